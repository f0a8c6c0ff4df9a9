-- uses: bookings, reconcile_orders, lines
WITH counted AS (
    SELECT *, (SELECT count(*) FROM reconcile_orders
        WHERE order_id = b.memo AND if(b.doc_type = 'Payment', principal >= 0, principal <= 0)
    ) AS times_counted
    FROM bookings b WHERE doc_type IN ('Payment', 'Customer Refund') AND amount IS NOT NULL
)
SELECT row_seq, memo, doc_type, amount, times_counted,
    CASE WHEN times_counted > 1 THEN 'counted_repeatedly'
        WHEN memo IN (SELECT order_id FROM reconcile_orders) THEN 'wrong_sign'
        WHEN unreferenced THEN 'unreferenced'
        WHEN memo IN (SELECT order_id FROM lines) THEN 'order_not_reconciled'
        ELSE 'not_on_statement' END AS cause
FROM counted WHERE times_counted <> 1
