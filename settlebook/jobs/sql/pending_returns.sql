-- uses: rma_order_lines
SELECT DISTINCT batch_label, country, order_id FROM rma_order_lines WHERE pending_receipt
