-- uses: lines
SELECT batch_label, country, strftime(posted_day, '%Y-%m') AS posted_month,
    date_diff('month', posted_day, (period || '-01')::DATE)::INT AS months_late,
    count(*) AS line_count,
    sum(if(amount_type IN ('ItemPrice', 'Promotion'), amount, 0))::DECIMAL(18, 2) AS revenue,
    sum(if(amount_type IN ('ItemPrice', 'Promotion'), 0, amount))::DECIMAL(18, 2) AS charges
FROM lines
WHERE amount IS NOT NULL AND strftime(posted_day, '%Y-%m') <> period
GROUP BY ALL
