-- uses: exception_report
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY country, customer_id, reason) AS same_reason
    FROM exception_report
)
SELECT country,
    row_number() OVER (PARTITION BY country ORDER BY sum(abs(delta)) DESC, customer_id)::INT
        AS rank_no,
    customer_id, count(*) AS red_orders, sum(abs(delta))::DECIMAL(18, 2) AS gross_delta,
    first(reason ORDER BY same_reason DESC, reason) AS main_reason
FROM counted GROUP BY country, customer_id
QUALIFY rank_no <= 20
