-- uses: lines
SELECT sku, count(*) AS line_count, sum(count(*)) OVER ()::BIGINT AS unknown_lines
FROM lines ANTI JOIN products USING (sku)
WHERE sku IS NOT NULL GROUP BY sku
QUALIFY line_count >= unknown_lines * 0.0015
