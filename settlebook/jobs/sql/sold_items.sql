-- uses: lines
SELECT country, order_id, sku,
    sum(amount) FILTER (amount_type = 'ItemPrice' AND amount_description = 'Principal')
        AS principal,
    -sum(amount) FILTER (amount_description = 'Commission') AS commission,
    -sum(amount) FILTER (amount_description IN ('Commission', 'FBAPerUnitFulfillmentFee')) AS fee
FROM lines
WHERE transaction_type = 'Order' AND order_id IS NOT NULL AND sku IS NOT NULL
GROUP BY ALL HAVING principal > 0
