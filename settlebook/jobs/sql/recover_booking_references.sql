-- uses: bookings, lines
SELECT row_seq, memo, doc_type, amount, min(word) AS order_id
FROM (
    SELECT *, unnest(regexp_extract_all(memo, '[\pL\pN]+(-[\pL\pN]+)*')) AS word
    FROM bookings ANTI JOIN lines ON order_id = memo
)
WHERE doc_type IN ('Payment', 'Customer Refund') AND amount IS NOT NULL
    AND word IN (SELECT order_id FROM lines)
GROUP BY ALL HAVING count(DISTINCT word) = 1
