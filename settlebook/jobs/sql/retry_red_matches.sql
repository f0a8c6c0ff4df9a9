-- uses: red_reasons
SELECT batch_label, country, order_id, delta AS first_delta, sale, credit, d AS delta,
    CASE WHEN d = 0 THEN 'exact' WHEN abs(d) <= 20 THEN 'white' ELSE 'red' END AS tier, reason
FROM red_reasons WHERE retried
