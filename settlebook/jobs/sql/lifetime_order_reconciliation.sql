-- uses: reconcile_orders, order_components, bookings, erp_lines
WITH summed AS (
    SELECT country, order_id, sum(r.principal) AS principal, sum(facilitator_tax) AS withheld,
        sum(r.grand_total)::DECIMAL(18, 2) AS grand_total, count(*) AS batch_count,
        count(*) FILTER (tier = 'red') AS red_batches, sum(delta)::DECIMAL(18, 2) AS written_off
    FROM reconcile_orders r JOIN order_components USING (batch_label, country, order_id)
    GROUP BY ALL
), matched AS (
    SELECT *,
        (SELECT coalesce(sum(amount), 0) FROM bookings
            WHERE memo = o.order_id AND doc_type = 'Payment' AND o.principal >= 0
        )::DECIMAL(18, 2) AS sale,
        (SELECT coalesce(sum(amount), 0) FROM bookings
            WHERE memo = o.order_id AND doc_type = 'Customer Refund' AND o.principal <= 0
        )::DECIMAL(18, 2) AS credit,
        (SELECT coalesce(sum(amount), 0) FROM erp_lines e
            WHERE e.order_id = o.order_id AND item = 'AVATAX' AND o.withheld <> 0
                AND (o.principal = 0
                    OR doc_type = if(o.principal > 0, 'Sales Order', 'Credit Memo'))
        )::DECIMAL(18, 2) AS tax_adjust
    FROM summed o
)
SELECT country, order_id, grand_total, sale, credit, tax_adjust,
    (grand_total - sale - credit + tax_adjust)::DECIMAL(18, 2) AS delta,
    CASE WHEN delta = 0 THEN 'exact' WHEN abs(delta) <= 20 THEN 'white' ELSE 'red' END AS tier,
    batch_count, red_batches, written_off, red_batches > 0 AND tier <> 'red' AS timing_only
FROM matched
