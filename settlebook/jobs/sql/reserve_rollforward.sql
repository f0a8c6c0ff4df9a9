-- uses: lines
WITH periods AS (
    SELECT country, period, (period || '-01')::DATE AS first_day,
        coalesce(-sum(amount) FILTER (amount_description = 'Reserve Held'), 0)::DECIMAL(18, 2)
            AS held,
        coalesce(sum(amount) FILTER (amount_description = 'Reserve Released'), 0)::DECIMAL(18, 2)
            AS released
    FROM lines WHERE period IS NOT NULL GROUP BY ALL
)
SELECT p.country, p.period, p.held, p.released, coalesce(q.held, 0)::DECIMAL(18, 2) AS due,
    (due - p.released)::DECIMAL(18, 2) AS shortfall,
    sum(p.held - p.released) OVER (PARTITION BY p.country ORDER BY p.period)::DECIMAL(18, 2)
        AS outstanding
FROM periods p
LEFT JOIN periods q ON q.country = p.country AND q.first_day = p.first_day - INTERVAL 1 MONTH
