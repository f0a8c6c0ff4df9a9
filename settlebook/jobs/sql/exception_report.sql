-- uses: classify_red_deltas, order_customers, rma_order_lines
SELECT batch_label, country, order_id, customer_id, delta, reason,
    CASE WHEN bool_or(reason = 'Missing Refund') OVER (PARTITION BY batch_label, country)
            THEN if(pending_receipt, 'RMA Missing Refund / Pending Receipt', reason)
        WHEN abs(delta) = 2 * abs(grand_total) OR grand_total = 0 THEN 'Missing RMA'
        WHEN reason IN ('Missing Payment', 'Base Price Delta') THEN reason
        ELSE 'Unknown Error: Check Delta'
    END AS report_reason
FROM classify_red_deltas
JOIN order_customers USING (order_id)
LEFT JOIN (SELECT DISTINCT batch_label, country, order_id, pending_receipt FROM rma_order_lines)
    USING (batch_label, country, order_id)
