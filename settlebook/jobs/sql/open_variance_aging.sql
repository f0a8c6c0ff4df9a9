-- uses: lifetime_order_reconciliation, lines
WITH ages AS (
    SELECT country, order_id, (SELECT max(posted_day) FROM lines) - max(posted_day) AS age
    FROM lines GROUP BY country, order_id
)
SELECT country,
    CASE WHEN age IS NULL THEN 'undated' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
        WHEN age <= 90 THEN '61-90' WHEN age <= 180 THEN '91-180' ELSE '181+' END AS bucket,
    count(*) AS order_count, sum(greatest(delta, 0))::DECIMAL(18, 2) AS underbooked,
    sum(least(delta, 0))::DECIMAL(18, 2) AS overbooked
FROM lifetime_order_reconciliation JOIN ages USING (country, order_id)
WHERE tier = 'red' GROUP BY ALL
