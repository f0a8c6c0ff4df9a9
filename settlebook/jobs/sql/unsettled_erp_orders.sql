-- uses: erp_lines, lines, bookings
SELECT order_id, count(*) FILTER (doc_type = 'Sales Order') AS line_count,
    coalesce(sum(amount) FILTER (doc_type = 'Sales Order'), 0)::DECIMAL(18, 2) AS ordered,
    coalesce(sum(amount) FILTER (doc_type = 'Credit Memo'), 0)::DECIMAL(18, 2) AS credited,
    (SELECT coalesce(sum(amount), 0) FROM bookings
        WHERE memo = e.order_id AND doc_type = 'Payment')::DECIMAL(18, 2) AS paid,
    (SELECT coalesce(sum(amount), 0) FROM bookings
        WHERE memo = e.order_id AND doc_type = 'Customer Refund')::DECIMAL(18, 2) AS refunded
FROM erp_lines e ANTI JOIN lines USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY order_id HAVING line_count > 0
