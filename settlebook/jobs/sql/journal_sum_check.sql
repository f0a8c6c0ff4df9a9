-- uses: journal_lines, summed_lines, payout_totals
WITH targets AS (
    SELECT batch_label, country,
        if(amount_type IN ('ItemPrice', 'Promotion'), 'JE1', 'JE2') AS journal, sum(amount) AS due
    FROM summed_lines GROUP BY ALL
)
SELECT batch_label, country, coalesce(j.journal, 'total') AS journal, currency,
    sum(debit - credit)::DECIMAL(18, 2) AS amount,
    sum(coalesce(due, 0))::DECIMAL(18, 2) AS target,
    sum(debit - credit - coalesce(due, 0))::DECIMAL(18, 2) AS difference
FROM journal_lines j
JOIN payout_totals USING (batch_label, country)
LEFT JOIN targets USING (batch_label, country, journal)
WHERE line_kind = 'clearing'
GROUP BY batch_label, country, currency, ROLLUP (j.journal)
