-- uses: lines, normalize_skus
WITH best AS (
    SELECT n.sku AS raw_sku, p.sku
    FROM normalize_skus n
    JOIN products p ON contains(n.normalized, p.sku) OR contains(n.normalized, p.asin)
    WHERE p.sku <> '' AND p.asin <> '' AND NOT ends_with(n.normalized, 'N01')
    QUALIFY row_number() OVER (PARTITION BY n.sku ORDER BY length(p.sku) DESC, p.sku) = 1
)
SELECT row_seq, batch_label, country, l.sku AS raw_sku, coalesce(b.sku, n.normalized) AS sku,
    coalesce(b.sku <> n.normalized, false) AS resolved
FROM lines l
LEFT JOIN normalize_skus n ON n.sku = l.sku
LEFT JOIN best b ON b.raw_sku = l.sku
