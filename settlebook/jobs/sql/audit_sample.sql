-- uses: lines
WITH totals AS (
    SELECT row_seq, batch_label, country, order_id, amount,
        sum(abs(amount)) OVER (PARTITION BY batch_label, country ORDER BY row_seq)::DECIMAL(18, 2)
            AS running_total
    FROM lines WHERE amount IS NOT NULL
)
SELECT *, ((running_total + 2500) * 100)::BIGINT // 500000
    - ((running_total - abs(amount) + 2500) * 100)::BIGINT // 500000 AS hits
FROM totals WHERE hits > 0
