-- uses: lines, bookings
WITH posted AS (
    SELECT country, order_id, transaction_type, min(posted_day) AS posted
    FROM lines
    WHERE amount_description = 'Principal' AND transaction_type IN ('Order', 'Refund')
        AND order_id IS NOT NULL AND posted_day IS NOT NULL
    GROUP BY ALL
), booked AS (
    SELECT memo AS order_id, if(doc_type = 'Payment', 'Order', 'Refund') AS transaction_type,
        min(booked_date) AS booked
    FROM bookings
    WHERE doc_type IN ('Payment', 'Customer Refund') AND amount IS NOT NULL AND NOT unreferenced
    GROUP BY ALL
), delays AS (
    SELECT country, transaction_type, count(*) AS posted_orders, count(booked) AS booked_orders,
        count(*) FILTER (booked > last_day(posted)) AS booked_in_later_month,
        list_sort(list((booked - posted)::INT) FILTER (booked IS NOT NULL)) AS days
    FROM posted LEFT JOIN booked USING (order_id, transaction_type)
    GROUP BY ALL
)
SELECT * EXCLUDE (days),
    days[(50 * booked_orders + 99) // 100] AS p50_days,
    days[(90 * booked_orders + 99) // 100] AS p90_days,
    days[(99 * booked_orders + 99) // 100] AS p99_days
FROM delays
