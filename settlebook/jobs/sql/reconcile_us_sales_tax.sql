-- uses: reconcile_orders, order_components
SELECT batch_label, country, order_id, tax, facilitator_tax, tax_adjust,
    (-facilitator_tax - tax_adjust)::DECIMAL(18, 2) AS mf_tax, delta
FROM reconcile_orders JOIN order_components USING (batch_label, country, order_id)
WHERE country = 'US'
