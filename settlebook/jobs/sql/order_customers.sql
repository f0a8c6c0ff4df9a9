WITH names AS (
    SELECT order_id, customer_name, string_split(customer_name, ' ')[1] AS customer_code
    FROM erp_orders ANTI JOIN tax_agencies USING (customer_name)
    WHERE order_id IS NOT NULL
    GROUP BY order_id, customer_name
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY min(row_seq) DESC) = 1
), ids AS (
    SELECT * FROM customer_ids
    QUALIFY row_number() OVER (PARTITION BY customer_code ORDER BY row_seq) = 1
)
SELECT order_id, customer_name, customer_code, customer_id
FROM names LEFT JOIN ids USING (customer_code)
