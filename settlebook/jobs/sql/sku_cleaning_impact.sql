-- uses: item_fee_lines, clean_statement_skus, catalogue
WITH moves AS (
    SELECT f.batch_label, f.country, amount, f.brand AS was, coalesce(c.brand, 'Multi-Brand') AS now
    FROM item_fee_lines f
    JOIN clean_statement_skus s USING (row_seq)
    LEFT JOIN catalogue c ON c.sku = s.sku
)
SELECT batch_label, country, brand,
    sum(if(was = brand, amount, 0))::DECIMAL(18, 2) AS fees_before,
    sum(if(now = brand, amount, 0))::DECIMAL(18, 2) AS fees_after,
    count(*) FILTER (was <> brand) AS lines_gained, count(*) FILTER (now <> brand) AS lines_lost
FROM (SELECT *, unnest(list_distinct([was, now])) AS brand FROM moves)
GROUP BY ALL
