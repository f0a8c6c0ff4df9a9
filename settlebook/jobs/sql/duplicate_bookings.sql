-- uses: bookings
SELECT row_seq, memo, doc_type, amount, lag(row_seq) OVER alike AS previous_row_seq,
    (booked_date - lag(booked_date) OVER alike)::INT AS days_apart
FROM bookings
WHERE doc_type IN ('Payment', 'Customer Refund') AND amount <> 0 AND booked_date IS NOT NULL
    AND NOT unreferenced
WINDOW alike AS (PARTITION BY memo, doc_type, amount ORDER BY booked_date, row_seq)
QUALIFY days_apart <= 3
