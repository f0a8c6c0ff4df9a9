-- uses: lines
WITH RECURSIVE steps (sku, value, step) AS (
    SELECT DISTINCT sku, sku, 0 FROM lines WHERE sku IS NOT NULL
    UNION ALL
    SELECT sku, next_value, step + 1 FROM (
        SELECT *,
            list_filter(string_split(value, '.'), lambda piece: contains(piece[2:], '-'))[1] AS hit,
            coalesce(regexp_replace(hit, '-[^-]*$', ''), string_split(value, '.')[-1]) AS next_value
        FROM steps
        WHERE contains(value, '.') OR (contains(value, '-')
            AND right(value, 3) NOT IN ('N01', '-01', '-02', '-03', '-04', '-05'))
    )
    WHERE next_value NOT IN ('', value)
)
SELECT sku, arg_max(value, step) AS normalized, max(step) AS step_count FROM steps GROUP BY sku
