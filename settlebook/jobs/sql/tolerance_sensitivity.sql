-- uses: reconcile_orders
SELECT country, threshold,
    count(*) FILTER (delta <> 0 AND abs(delta) <= threshold) AS white_orders,
    count(*) FILTER (abs(delta) > threshold) AS red_orders,
    sum(if(abs(delta) <= threshold, delta, 0))::DECIMAL(18, 2) AS white_levy,
    sum(if(abs(delta) > threshold, delta, 0))::DECIMAL(18, 2) AS red_levy
FROM (
    SELECT *, unnest([0.05, 1, 5, 10, 20, 50, 100])::DECIMAL(18, 2) AS threshold
    FROM reconcile_orders
) GROUP BY ALL
