-- uses: lines
WITH parts AS (
    SELECT *, CASE
            WHEN amount_type = 'ItemWithheldTax'
                OR amount_description = 'MarketplaceFacilitatorTax-Principal' THEN 'withheld'
            WHEN amount_type IN ('ItemPrice', 'Promotion')
                THEN if(amount_description IN ('Tax', 'ShippingTax', 'GiftWrapTax'), 'tax', 'net')
        END AS part
    FROM (SELECT DISTINCT * EXCLUDE (row_seq, file_name) FROM lines)
    WHERE transaction_type IN ('Order', 'Refund')
), transactions AS (
    SELECT country, transaction_type,
        coalesce(strftime(min(posted_day), '%Y-%m'), min(period)) AS due_in,
        coalesce(sum(amount) FILTER (part = 'net'), 0) AS net,
        coalesce(sum(amount) FILTER (part = 'tax'), 0) AS charged,
        coalesce(sum(-amount) FILTER (part = 'withheld'), 0) AS withheld
    FROM parts WHERE part IS NOT NULL
    GROUP BY batch_label, country, order_id, transaction_type HAVING count(amount) > 0
)
SELECT country, due_in AS period, transaction_type,
    if(withheld <> 0, 'marketplace', if(charged <> 0, 'seller', 'nobody')) AS remitted_by,
    count(*) AS transactions, sum(net)::DECIMAL(18, 2) AS net_sales,
    sum(charged)::DECIMAL(18, 2) AS tax_charged, sum(withheld)::DECIMAL(18, 2) AS tax_withheld,
    sum(charged - withheld)::DECIMAL(18, 2) AS payable
FROM transactions GROUP BY ALL
