-- uses: lines, order_customers, catalogue
SELECT l.row_seq, batch_label, country, order_id, amount_description, sku, amount, total_amount,
    customer_name, customer_code, customer_id, product, brand, product_type, region_path
FROM lines l
LEFT JOIN order_customers USING (order_id)
LEFT JOIN catalogue USING (sku)
LEFT JOIN market_regions USING (country)
