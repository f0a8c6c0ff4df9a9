-- uses: lines
WITH parts AS (
    SELECT country, order_id, sku, transaction_type AS kind,
        if(amount_type = 'ItemPrice' AND amount_description = 'Principal', amount, 0) AS price,
        if(amount_description = 'Commission', amount, 0) AS fee
    FROM (SELECT DISTINCT * EXCLUDE (row_seq, file_name) FROM lines)
    WHERE amount IS NOT NULL AND order_id IS NOT NULL AND sku IS NOT NULL
), items AS (
    SELECT country, order_id, sku,
        sum(if(kind = 'Order', price, 0))::DECIMAL(18, 2) AS sold,
        sum(if(kind = 'Refund', -price, 0))::DECIMAL(18, 2) AS refunded,
        sum(if(kind = 'Order', -fee, 0))::DECIMAL(18, 2) AS commission,
        sum(if(kind = 'Refund', fee, 0))::DECIMAL(18, 2) AS commission_returned
    FROM parts GROUP BY ALL HAVING sold > 0 AND refunded > 0
)
SELECT * EXCLUDE (mills), greatest(refunded - sold, 0)::DECIMAL(18, 2) AS excess_refund,
    greatest((mills + 5) // 10 * 0.01 - commission_returned, 0)::DECIMAL(18, 2) AS commission_owed
FROM (
    SELECT *, (greatest(commission, 0) * 1000)::BIGINT * (least(refunded, sold) * 100)::BIGINT
        // (sold * 100)::BIGINT AS mills
    FROM items
)
WHERE excess_refund > 0 OR commission_owed > 0.01
