-- uses: lines
WITH held AS (
    SELECT batch_label, country, file_name, amount,
        [settlement_id, raw_total_amount, currency, transaction_type, order_id, amount_type,
            amount_description, raw_amount, posted_date, sku] AS fields,
        count(*) AS copies, sum(count(*)) OVER file AS size, min(min(row_seq)) OVER file AS loaded
    FROM lines WHERE settlement_id IS NOT NULL
    GROUP BY batch_label, country, file_name, amount, fields
    WINDOW file AS (PARTITION BY batch_label, country, file_name)
)
SELECT batch_label, country, a.file_name AS earlier_file, b.file_name AS later_file,
    sum(least(a.copies, b.copies))::BIGINT AS shared_lines,
    coalesce(sum(least(a.copies, b.copies) * a.amount), 0)::DECIMAL(18, 2) AS shared_amount,
    CASE WHEN shared_lines = a.size AND shared_lines = b.size THEN 'identical'
        WHEN shared_lines IN (a.size, b.size) THEN 'contained'
        ELSE 'overlapping' END AS relation
FROM held a JOIN held b USING (batch_label, country, fields)
WHERE a.loaded < b.loaded
GROUP BY batch_label, country, a.file_name, b.file_name, a.size, b.size
