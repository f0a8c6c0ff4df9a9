-- uses: item_fee_lines
SELECT batch_label, country, sku, in_catalogue, count(*) AS line_count,
    sum(amount)::DECIMAL(18, 2) AS amount
FROM item_fee_lines WHERE sku IS NOT NULL AND listed_brand IS NULL
GROUP BY ALL
