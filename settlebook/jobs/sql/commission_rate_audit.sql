-- uses: sold_items
WITH rated AS (
    SELECT *, (((commission * 10000000)::HUGEINT // (principal * 100)::HUGEINT + 5) // 10)::BIGINT
        AS rate_bp
    FROM sold_items WHERE commission > 0
), usual AS (
    SELECT country, sku, list(rate_bp ORDER BY rate_bp)[(count(*) + 1) // 2] AS usual_bp
    FROM rated GROUP BY ALL HAVING count(*) >= 5
)
SELECT country, order_id, sku, principal::DECIMAL(18, 2) AS principal,
    commission::DECIMAL(18, 2) AS commission, rate_bp, usual_bp,
    round(commission - usual_bp * principal * 0.0001, 2)::DECIMAL(18, 2) AS overcharge
FROM rated JOIN usual USING (country, sku)
WHERE rate_bp > usual_bp + 100
