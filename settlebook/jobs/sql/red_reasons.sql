-- uses: reconcile_orders, bookings
-- Each red order twice: as first matched, and as retried against all its bookings.
WITH attempts AS (
    SELECT *, false AS retried FROM reconcile_orders WHERE tier = 'red'
    UNION ALL
    SELECT * REPLACE (
        (SELECT coalesce(sum(amount), 0) FROM bookings
            WHERE memo = r.order_id AND doc_type = 'Payment')::DECIMAL(18, 2) AS sale,
        (SELECT coalesce(sum(amount), 0) FROM bookings
            WHERE memo = r.order_id AND doc_type = 'Customer Refund')::DECIMAL(18, 2) AS credit
    ), true
    FROM reconcile_orders r WHERE tier = 'red'
)
SELECT *, grand_total AS g, (g - sale - credit + tax_adjust)::DECIMAL(18, 2) AS d,
    CASE WHEN abs(d) <= 20 THEN NULL
        WHEN g >= 0 AND d = g AND (sale = 0 OR credit = 0) THEN 'Missing Payment'
        WHEN abs(d) < abs(g) THEN 'Base Price Delta'
        WHEN credit <> 0 AND sale > abs(credit) THEN 'Refund less than total amount'
        WHEN abs(d) = 2 * abs(g) OR g = 0 OR principal = 0 OR (g < 0 AND credit = 0)
            THEN 'Missing Refund'
        WHEN g < 0 AND principal = g AND sale = abs(credit)
            THEN 'Purchase in previous period''s Marketplace Statement'
        ELSE 'Unknown Error: Check Delta'
    END AS reason
FROM attempts
