-- uses: order_components, bookings, erp_lines
WITH matched AS (
    SELECT batch_label, country, order_id, customer_id, principal, grand_total,
        (SELECT coalesce(sum(amount), 0) FROM bookings
            WHERE memo = o.order_id AND doc_type = 'Payment' AND o.principal >= 0
        )::DECIMAL(18, 2) AS sale,
        (SELECT coalesce(sum(amount), 0) FROM bookings
            WHERE memo = o.order_id AND doc_type = 'Customer Refund' AND o.principal <= 0
        )::DECIMAL(18, 2) AS credit,
        (SELECT coalesce(sum(amount), 0) FROM erp_lines e
            WHERE e.order_id = o.order_id AND item = 'AVATAX' AND o.facilitator_tax <> 0
                AND (o.principal = 0
                    OR doc_type = if(o.principal > 0, 'Sales Order', 'Credit Memo'))
        )::DECIMAL(18, 2) AS tax_adjust
    FROM order_components o
)
SELECT *, (grand_total - sale - credit + tax_adjust)::DECIMAL(18, 2) AS delta,
    CASE WHEN delta = 0 THEN 'exact' WHEN abs(delta) <= 20 THEN 'white' ELSE 'red' END AS tier
FROM matched
