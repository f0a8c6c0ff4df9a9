-- uses: reconcile_orders, retry_red_matches, order_customers, bookings
WITH retried AS (
    SELECT batch_label, country, order_id, customer_code, grand_total, tax_adjust,
        coalesce(t.sale, r.sale) AS s, coalesce(t.credit, r.credit) AS c,
        coalesce(t.delta, r.delta) AS d,
        d < 0 AND ((abs(d) = s AND grand_total = 0) OR abs(d) = 2 * grand_total) AS lacks_refund
    FROM reconcile_orders r
    JOIN order_customers USING (order_id)
    LEFT JOIN retry_red_matches t USING (batch_label, country, order_id)
), judged AS (
    SELECT *, CASE WHEN NOT lacks_refund THEN NULL WHEN refunds IS NULL THEN 'no_refund'
        WHEN count(*) OVER (PARTITION BY customer_code, lacks_refund) > 1 THEN 'ambiguous'
        ELSE 'matched' END AS refund_status
    FROM retried LEFT JOIN (
        SELECT customer_code, sum(amount) AS refunds FROM bookings
        WHERE doc_type = 'Customer Refund' AND unreferenced GROUP BY ALL
    ) USING (customer_code)
)
SELECT batch_label, country, order_id, grand_total, s AS sale,
    if(refund_status = 'matched', refunds, c)::DECIMAL(18, 2) AS credit, tax_adjust,
    (grand_total - sale - credit + tax_adjust)::DECIMAL(18, 2) AS delta,
    CASE WHEN delta = 0 THEN 'exact' WHEN abs(delta) <= 20 THEN 'white' ELSE 'red' END AS tier,
    refund_status
FROM judged
