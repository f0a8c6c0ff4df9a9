-- uses: lines, clean_statement_skus, catalogue
WITH cleaned AS (
    SELECT l.* REPLACE (s.sku AS sku),
        if(amount_type IN ('ItemPrice', 'Promotion'), transaction_type, NULL) AS revenue_of
    FROM lines l JOIN clean_statement_skus s USING (row_seq)
    WHERE amount IS NOT NULL AND l.sku IS NOT NULL
), sums AS (
    SELECT country, sku, count(DISTINCT order_id) AS order_count,
        sum(if(revenue_of = 'Order', amount, 0))::DECIMAL(18, 2) AS sold,
        sum(if(revenue_of = 'Refund', amount, 0))::DECIMAL(18, 2) AS refunded,
        sum(amount)::DECIMAL(18, 2) AS net
    FROM cleaned GROUP BY ALL
)
SELECT country, sku, coalesce(brand, 'Multi-Brand') AS brand, order_count, sold, refunded,
    (net - sold - refunded)::DECIMAL(18, 2) AS charges, net,
    rank() OVER (PARTITION BY country ORDER BY net DESC) AS net_rank
FROM sums LEFT JOIN catalogue USING (sku)
