-- uses: order_customers
SELECT customer_name, count(*) AS order_count
FROM order_customers WHERE contains(customer_name, 'Tax') GROUP BY ALL
