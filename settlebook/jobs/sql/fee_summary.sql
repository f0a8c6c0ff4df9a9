-- uses: summed_lines
SELECT batch_label, country, amount_type, transaction_type, amount_description, false AS is_total,
    sum(amount)::DECIMAL(18, 2) AS amount
FROM summed_lines GROUP BY ALL
UNION ALL
SELECT batch_label, country, NULL, NULL, NULL, true, sum(amount)::DECIMAL(18, 2)
FROM summed_lines GROUP BY batch_label, country
