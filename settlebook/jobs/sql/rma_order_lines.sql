-- uses: classify_red_deltas
SELECT batch_label, country, row_seq, order_id, doc_id, doc_type, item,
    count(*) OVER (PARTITION BY batch_label, country, doc_id) AS line_count,
    bool_or(doc_type IS NOT DISTINCT FROM 'Credit Memo')
        OVER (PARTITION BY batch_label, country, order_id) AS pending_receipt
FROM classify_red_deltas JOIN erp_orders USING (order_id)
WHERE reason = 'Missing Refund' AND doc_id IS NOT NULL AND starts_with(item, 'PRD')
