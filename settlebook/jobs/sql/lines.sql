SELECT * EXCLUDE (amount, total_amount, a, t),
    amount AS raw_amount,
    total_amount AS raw_total_amount,
    CASE WHEN regexp_full_match(a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
        THEN TRY_CAST(a AS DECIMAL(18, 2)) END AS amount,
    CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
        THEN TRY_CAST(t AS DECIMAL(18, 2)) END AS total_amount,
    nullif(regexp_extract(batch_label, '(0[1-9]|1[0-2])\.([0-9]{4})', 2) || '-'
        || regexp_extract(batch_label, '(0[1-9]|1[0-2])\.([0-9]{4})', 1), '-') AS period,
    CASE WHEN contains(posted_date, '0000') THEN NULL
        WHEN regexp_full_match(posted_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(posted_date, '%Y-%m-%d')
        WHEN regexp_full_match(posted_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
            THEN try_strptime(posted_date, '%d.%m.%Y')
    END::DATE AS posted_day
FROM (
    SELECT *,
        replace(regexp_replace(amount, '^[[:space:]]+|[[:space:]]+$', '', 'g'), ',', '.') AS a,
        replace(regexp_replace(total_amount, '^[[:space:]]+|[[:space:]]+$', '', 'g'), ',', '.') AS t
    FROM statement_lines
    WHERE settlement_id IS DISTINCT FROM 'settlement-id'
)
