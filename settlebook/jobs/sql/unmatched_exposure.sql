-- uses: unmatched_principals
SELECT batch_label, country, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
FROM unmatched_principals GROUP BY ALL
