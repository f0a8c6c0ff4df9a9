-- uses: sold_items, catalogue
SELECT country, coalesce(product_type, 'Corporate') AS product_type, count(*) AS item_count,
    regr_intercept(fee, principal) AS base_fee, regr_slope(fee, principal) AS rate,
    if(count(DISTINCT fee) > 1, regr_r2(fee, principal), NULL) AS r_squared
FROM sold_items LEFT JOIN catalogue USING (sku)
WHERE fee > 0
GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT principal) > 1
