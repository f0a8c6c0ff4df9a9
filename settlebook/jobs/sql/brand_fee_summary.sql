-- uses: item_fee_lines
SELECT batch_label, country, brand, grouping(brand) = 1 AS is_total,
    sum(if(amount_description = 'Commission', amount, 0))::DECIMAL(18, 2) AS commission,
    sum(if(amount_description = 'Commission', 0, amount))::DECIMAL(18, 2) AS fulfillment,
    sum(amount)::DECIMAL(18, 2) AS grand_total
FROM item_fee_lines
GROUP BY batch_label, country, ROLLUP (brand)
