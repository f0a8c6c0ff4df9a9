-- uses: lines
WITH prices AS (
    SELECT * FROM lines
    WHERE amount_type = 'ItemPrice' AND amount_description = 'Principal' AND order_id IS NOT NULL
        AND posted_day IS NOT NULL
), sales AS (
    SELECT country, order_id, min(posted_day) AS sold
    FROM prices WHERE transaction_type = 'Order' GROUP BY ALL
), orders AS (
    SELECT *, date_diff('month', sold, (SELECT max(posted_day) FROM prices)) AS horizon,
        date_diff('month', sold, (
            SELECT min(posted_day) FROM prices
            WHERE country = s.country AND order_id = s.order_id AND transaction_type = 'Refund'
                AND posted_day >= s.sold
        )) AS delay
    FROM sales s
)
SELECT country, strftime(sold, '%Y-%m') AS sale_month, months_after, count(*) AS order_count,
    count(*) FILTER (delay <= months_after) AS refunded_orders,
    refunded_orders / order_count AS refund_rate
FROM (SELECT *, unnest(range(horizon + 1))::INT AS months_after FROM orders)
GROUP BY country, sale_month, months_after
