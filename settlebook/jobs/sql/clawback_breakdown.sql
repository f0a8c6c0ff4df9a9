-- uses: enrich_statement
SELECT row_seq, batch_label, country, order_id, sku, amount_description, amount, customer_name,
    customer_id, coalesce(product, 'Corporate') AS product, coalesce(brand, 'Multi-Brand') AS brand,
    coalesce(product_type, 'Corporate') AS product_type
FROM enrich_statement
WHERE amount IS NOT NULL
    AND amount_description IN ('COMPENSATED_CLAWBACK', 'REVERSAL_REIMBURSEMENT')
