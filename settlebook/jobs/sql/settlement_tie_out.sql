-- uses: lines
SELECT batch_label, country, settlement_id, count(total_amount) AS payout_rows,
    sum(total_amount)::DECIMAL(18, 2) AS payout,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS line_total,
    count(raw_amount) - count(amount) AS unreadable_lines,
    (payout - line_total)::DECIMAL(18, 2) AS difference,
    CASE WHEN payout_rows = 0 THEN 'no_payout' WHEN payout_rows > 1 THEN 'repeated_payout'
        WHEN difference = 0 THEN 'tied' ELSE 'differs' END AS status
FROM lines WHERE settlement_id IS NOT NULL
GROUP BY batch_label, country, settlement_id
