-- uses: lines, bookings, payment_journal
-- Every item at every month-end of its country and account, whether it has moved by then or not.
WITH movements (account_id, reference, booking, month, booked, cleared) AS (
    SELECT account_id, if(unreferenced, NULL, memo), if(unreferenced, row_seq, NULL),
        strftime(booked_date, '%Y-%m'), amount, 0
    FROM bookings WHERE amount IS NOT NULL
    UNION ALL
    SELECT account_id, order_id, NULL, period, 0, credit - debit
    FROM payment_journal JOIN (SELECT DISTINCT batch_label, period FROM lines) USING (batch_label)
), placed AS (
    SELECT movements.*, country
    FROM movements LEFT JOIN (
        SELECT order_id AS reference, arg_min(country, row_seq) AS country FROM lines GROUP BY ALL
    ) USING (reference)
    WHERE account_id IN ('241', '117') AND month IS NOT NULL
), ends AS (
    SELECT DISTINCT country, account_id, month FROM placed
)
SELECT e.country, e.account_id, e.month, reference, booking,
    sum(if(p.month = e.month, booked, 0)) AS booked_then,
    sum(if(p.month = e.month, cleared, 0)) AS cleared_then,
    sum(if(p.month <= e.month, booked - cleared, 0))::DECIMAL(18, 2) AS balance,
    max(p.month) FILTER (p.month <= e.month) AS last_moved
FROM ends e
JOIN placed p ON p.country IS NOT DISTINCT FROM e.country AND p.account_id = e.account_id
GROUP BY e.country, e.account_id, e.month, reference, booking
