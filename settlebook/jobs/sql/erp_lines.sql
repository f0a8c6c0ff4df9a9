WITH bare AS (
    SELECT *, regexp_replace(regexp_replace(amount, '[,€$£Â¬]|Can|â\x{82}', '', 'g'),
        '^[[:space:]]+|[[:space:]]+$', '', 'g') AS a
    FROM erp_orders
), signed AS (
    SELECT * REPLACE (replace(rtrim(replace(a, '(', '-'), ')'), '--', '-') AS a) FROM bare
)
SELECT * EXCLUDE (amount, a),
    amount AS raw_amount,
    CASE WHEN regexp_full_match(a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
        THEN TRY_CAST(a AS DECIMAL(18, 2)) END AS amount
FROM signed
