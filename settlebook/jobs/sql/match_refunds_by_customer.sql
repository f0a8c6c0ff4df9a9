-- uses: reconcile_orders, order_customers, bookings
WITH loose AS (
    SELECT customer_code, sum(amount) AS refunds FROM bookings
    WHERE doc_type = 'Customer Refund' AND unreferenced GROUP BY ALL
), judged AS (
    SELECT r.*, customer_code,
        CASE WHEN refunds IS NULL THEN 'no_refund'
            WHEN count(*) OVER (PARTITION BY customer_code) > 1 THEN 'ambiguous'
            ELSE 'matched' END AS status,
        if(status = 'matched', refunds, credit)::DECIMAL(18, 2) AS c,
        (grand_total - sale - c + tax_adjust)::DECIMAL(18, 2) AS d
    FROM reconcile_orders r
    JOIN order_customers USING (order_id)
    LEFT JOIN loose USING (customer_code)
    WHERE delta < 0 AND ((abs(delta) = sale AND grand_total = 0) OR abs(delta) = 2 * grand_total)
)
SELECT batch_label, country, order_id, customer_code, status, delta AS first_delta, c AS credit,
    d AS delta, CASE WHEN d = 0 THEN 'exact' WHEN abs(d) <= 20 THEN 'white' ELSE 'red' END AS tier
FROM judged
