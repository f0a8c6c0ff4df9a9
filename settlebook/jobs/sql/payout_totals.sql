-- uses: lines
SELECT batch_label, country, coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS payout,
    first(currency ORDER BY row_seq) AS currency, count(DISTINCT settlement_id) AS settlement_count
FROM lines GROUP BY ALL
