-- uses: journal_lines
SELECT batch_label, country, journal, count(*) AS line_count, sum(debit)::DECIMAL(18, 2) AS debit,
    sum(credit)::DECIMAL(18, 2) AS credit, abs(sum(debit) - sum(credit)) < 0.01 AS balanced
FROM journal_lines GROUP BY batch_label, country, journal
