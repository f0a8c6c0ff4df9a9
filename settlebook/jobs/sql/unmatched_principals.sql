-- uses: lines, order_customers
SELECT row_seq, batch_label, country, l.order_id, amount, posted_date, customer_name,
    CASE WHEN l.order_id IS NULL THEN 'no_order_id'
        WHEN c.order_id IS NULL THEN 'order_not_in_erp'
        ELSE 'no_customer_id' END AS cause
FROM lines l LEFT JOIN order_customers c ON c.order_id = l.order_id
WHERE amount_description = 'Principal' AND customer_id IS NULL
