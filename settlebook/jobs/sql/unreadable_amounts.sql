-- uses: lines, erp_lines, bookings
SELECT * EXCLUDE (amount) FROM (
    SELECT 'statement_lines' AS source_table, 'amount' AS source_column, row_seq,
        raw_amount AS raw_value, amount
    FROM lines
    UNION ALL
    SELECT 'statement_lines', 'total_amount', row_seq, raw_total_amount, total_amount FROM lines
    UNION ALL
    SELECT 'erp_orders', 'amount', row_seq, raw_amount, amount FROM erp_lines
    UNION ALL
    SELECT 'erp_payments', 'amount', row_seq, raw_amount, amount FROM bookings
)
WHERE raw_value IS NOT NULL AND amount IS NULL
