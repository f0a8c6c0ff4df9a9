-- uses: journal_lines
SELECT batch_label, country, journal, account_id, count(*) AS line_count,
    sum(debit)::DECIMAL(18, 2) AS debit, sum(credit)::DECIMAL(18, 2) AS credit
FROM journal_lines GROUP BY ALL
