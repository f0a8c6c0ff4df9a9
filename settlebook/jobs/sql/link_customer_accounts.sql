WITH RECURSIVE ties AS (
    SELECT customer_code, 'id ' || customer_id AS tie FROM customer_ids
    UNION
    SELECT customer_code, 'order ' || order_id
    FROM erp_orders JOIN customer_ids ON customer_code = string_split(customer_name, ' ')[1]
), links AS (
    SELECT DISTINCT a.customer_code AS source, b.customer_code AS target
    FROM ties a JOIN ties b USING (tie) WHERE a.customer_code <> b.customer_code
), reach (customer_code, reached) AS (
    SELECT customer_code, customer_code FROM customer_ids WHERE customer_code IS NOT NULL
    UNION
    SELECT customer_code, target FROM reach JOIN links ON source = reached
)
SELECT customer_code, min(reached) AS group_code, count(DISTINCT reached) AS group_size
FROM reach GROUP BY ALL
