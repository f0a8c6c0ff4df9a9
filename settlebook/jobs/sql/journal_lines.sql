-- uses: payment_journal, fee_journal
SELECT 'JE1' AS journal, * FROM payment_journal
UNION ALL BY NAME
SELECT 'JE2' AS journal, * FROM fee_journal
