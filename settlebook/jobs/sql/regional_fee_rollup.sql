-- uses: lines, payout_totals
WITH regions AS (
    SELECT DISTINCT country, 0 AS depth, 'All' AS region FROM lines
    UNION ALL
    SELECT country, depth::INT, array_to_string(levels[1:depth], ' : ') FROM (
        SELECT *, generate_subscripts(levels, 1) AS depth
        FROM (SELECT country, string_split(region_path, ' : ') AS levels FROM market_regions)
    )
)
SELECT depth, region, p.currency, account_id, count(*) AS line_count,
    sum(amount)::DECIMAL(18, 2) AS amount
FROM lines
JOIN fee_accounts USING (amount_description)
JOIN payout_totals p USING (batch_label, country)
JOIN regions USING (country)
WHERE amount IS NOT NULL GROUP BY ALL
