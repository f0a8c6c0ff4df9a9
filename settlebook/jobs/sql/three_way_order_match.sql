-- uses: lines, erp_lines, bookings
WITH sides AS (
    SELECT DISTINCT order_id, unnest(['sale', 'refund']) AS side FROM lines WHERE order_id IS NOT NULL
), sums AS (
    SELECT order_id, side,
        (SELECT coalesce(sum(amount), 0) FROM lines l
            WHERE l.order_id = s.order_id AND transaction_type = if(side = 'sale', 'Order', 'Refund')
                AND amount_description IN ('Principal', 'Shipping', 'Tax', 'ShippingTax', 'GiftWrap',
                    'GiftWrapTax', 'Goodwill'))::DECIMAL(18, 2) AS statement_amount,
        (SELECT coalesce(sum(amount), 0) FROM erp_lines e
            WHERE e.order_id = s.order_id AND if(side = 'sale',
                doc_type IN ('Sales Order', 'Cash Sale'), doc_type = 'Credit Memo')
        )::DECIMAL(18, 2) AS document_amount,
        (SELECT coalesce(sum(amount), 0) FROM bookings
            WHERE memo = s.order_id AND doc_type = if(side = 'sale', 'Payment', 'Customer Refund')
        )::DECIMAL(18, 2) AS booked_amount
    FROM sides s
)
SELECT *,
    CASE WHEN document_amount = booked_amount THEN 'statement'
        WHEN statement_amount = booked_amount THEN 'documents'
        WHEN statement_amount = document_amount THEN 'bookings'
        ELSE 'all' END AS outlier,
    (greatest(statement_amount, document_amount, booked_amount)
        - least(statement_amount, document_amount, booked_amount))::DECIMAL(18, 2) AS spread,
    if(spread <= 20, 'white', 'red') AS tier
FROM sums
WHERE statement_amount <> document_amount OR statement_amount <> booked_amount
