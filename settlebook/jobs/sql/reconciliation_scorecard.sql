-- uses: reconcile_orders, batches
WITH periods AS (
    SELECT country, period, (period || '-01')::DATE AS first_day, count(*) AS order_count,
        count(*) FILTER (tier = 'white') AS white_orders,
        count(*) FILTER (tier = 'red') AS red_orders,
        avg((tier = 'exact')::INT) AS exact_rate, sum(delta)::DECIMAL(18, 2) AS written_off
    FROM reconcile_orders JOIN batches USING (batch_label, country)
    WHERE period IS NOT NULL GROUP BY ALL
)
SELECT country, period, order_count, white_orders, red_orders, exact_rate,
    (SELECT exact_rate FROM periods
        WHERE country = p.country AND first_day = p.first_day - INTERVAL 1 MONTH
    ) AS previous_exact_rate,
    written_off,
    sum(written_off) OVER (PARTITION BY country ORDER BY period)::DECIMAL(18, 2)
        AS written_off_to_date
FROM periods p
