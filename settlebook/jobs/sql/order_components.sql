-- uses: component_lines, order_customers
SELECT batch_label, country, order_id, customer_name, customer_code, customer_id,
    sum(if(kind = 'Principal', value, 0))::DECIMAL(18, 2) AS principal,
    sum(if(kind = 'Shipping', value, 0))::DECIMAL(18, 2) AS shipping,
    sum(if(kind = 'Tax', value, 0))::DECIMAL(18, 2) AS tax,
    sum(if(kind = 'ShippingTax', value, 0))::DECIMAL(18, 2) AS shipping_tax,
    sum(if(kind = 'GiftWrap', value, 0))::DECIMAL(18, 2) AS gift_wrap,
    sum(if(kind = 'GiftWrapTax', value, 0))::DECIMAL(18, 2) AS gift_wrap_tax,
    sum(if(kind = 'Goodwill', value, 0))::DECIMAL(18, 2) AS goodwill,
    sum(if(kind LIKE 'MarketplaceFacilitator%', value, 0))::DECIMAL(18, 2) AS facilitator_tax,
    sum(value)::DECIMAL(18, 2) AS grand_total
FROM (SELECT *, amount_description AS kind, coalesce(amount, 0) AS value FROM component_lines)
JOIN order_customers USING (order_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
