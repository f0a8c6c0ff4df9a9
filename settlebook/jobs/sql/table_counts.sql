-- uses: lines, order_customers, enrich_statement, clawback_breakdown, payment_journal
SELECT 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL SELECT 'erp_orders', count(*) FROM erp_orders
UNION ALL SELECT 'erp_payments', count(*) FROM erp_payments
UNION ALL SELECT 'customer_ids', count(*) FROM customer_ids
UNION ALL SELECT 'fee_accounts', count(*) FROM fee_accounts
UNION ALL SELECT 'statement', count(*) FROM lines
UNION ALL SELECT 'order_customers', count(*) FROM order_customers
UNION ALL SELECT 'enrich_statement', count(*) FROM enrich_statement
UNION ALL SELECT 'clawback_breakdown', count(*) FROM clawback_breakdown
UNION ALL SELECT 'payment_journal', count(*) FROM payment_journal
