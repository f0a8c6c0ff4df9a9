SELECT * EXCLUDE (amount, a),
    amount AS raw_amount,
    CASE WHEN regexp_full_match(a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
        THEN TRY_CAST(a AS DECIMAL(18, 2)) END AS amount,
    string_split(customer_name, ' ')[1] AS customer_code,
    coalesce(memo, 'Marketplace') = 'Marketplace' AS unreferenced
FROM (
    SELECT *, replace(regexp_replace(amount, '^[[:space:]]+|[[:space:]]+$', '', 'g'), ',', '') AS a
    FROM erp_payments
)
