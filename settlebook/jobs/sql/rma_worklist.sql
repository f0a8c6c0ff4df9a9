-- uses: rma_order_lines, reconcile_orders
SELECT batch_label, country, order_id, min(doc_id) AS doc_id, grand_total, sale, credit, delta
FROM rma_order_lines JOIN reconcile_orders USING (batch_label, country, order_id)
WHERE NOT pending_receipt
GROUP BY ALL
