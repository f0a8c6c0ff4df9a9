-- uses: unmatched_principals
SELECT batch_label, country, order_id, customer_name, cause, count(*) AS line_count,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
FROM unmatched_principals WHERE order_id IS NOT NULL GROUP BY ALL
