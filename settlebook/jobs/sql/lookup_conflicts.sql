-- uses: order_customers
WITH entries (lookup, lookup_key, row_seq, value, used) AS (
    SELECT 'brand', sku, row_seq, brand, brand FROM products
    UNION ALL
    SELECT 'customer_id', customer_code, row_seq, customer_id, customer_id FROM customer_ids
    UNION ALL
    SELECT 'order_customer', order_id, row_seq, e.customer_name, c.customer_name
    FROM (FROM erp_orders ANTI JOIN tax_agencies USING (customer_name)) e
    JOIN order_customers c USING (order_id)
)
SELECT lookup, lookup_key, count(*) AS row_count, count(DISTINCT [value]) AS value_count,
    first(used ORDER BY row_seq) AS used_value
FROM entries WHERE lookup_key IS NOT NULL
GROUP BY ALL HAVING value_count > 1
