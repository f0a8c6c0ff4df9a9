-- uses: rma_order_lines
SELECT batch_label, country, doc_id, 'T' AS fba_refund
FROM rma_order_lines WHERE line_count = 1 AND NOT pending_receipt
