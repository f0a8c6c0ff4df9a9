-- uses: red_reasons
SELECT batch_label, country, order_id, principal, grand_total, sale, credit, delta, reason
FROM red_reasons WHERE NOT retried
