-- uses: reconcile_orders, batches
WITH orders AS (
    SELECT *, sale = 0 AND credit = 0 AND delta = 0 AS idle,
        'Record Marketplace Payment - ' || batch_label || if(tier = 'red', ' - ', ' ') || order_id
            AS memo
    FROM reconcile_orders
), body (batch_label, country, line_kind, order_id, account_id, dr, cr, customer_id, memo) AS (
    SELECT batch_label, country, 'sale', order_id, '241', 0, abs(sale), customer_id, memo
    FROM orders WHERE sale <> 0 OR idle
    UNION ALL
    SELECT batch_label, country, 'refund', order_id, '117', abs(credit), 0, customer_id, memo
    FROM orders WHERE credit <> 0 OR idle
    UNION ALL
    SELECT batch_label, country, tier || '_levy', NULL, if(country IN ('US', 'CA'), '54', '599'),
        if(sum(delta) < 0, -sum(delta), 0), if(sum(delta) < 0, 0, sum(delta)), NULL,
        if(tier = 'red', 'Red Delta Levy', 'White Delta Levy')
    FROM orders WHERE tier <> 'exact' GROUP BY batch_label, country, tier
    UNION ALL
    SELECT batch_label, country, 'sales_tax', NULL, '474', abs(coalesce(sum(tax_adjust), 0)), 0,
        NULL, 'Record Marketplace Payment - ' || batch_label
    FROM batches LEFT JOIN orders USING (batch_label, country)
    WHERE country = 'US' GROUP BY batch_label, country
)
SELECT batch_label, country, line_kind, order_id, account_id, dr::DECIMAL(18, 2) AS debit,
    cr::DECIMAL(18, 2) AS credit, customer_id, memo
FROM (
    SELECT * FROM body
    UNION ALL
    SELECT batch_label, country, 'clearing', NULL, '742',
        if(sum(cr - dr) > 0, sum(cr - dr), 0), if(sum(dr - cr) > 0, sum(dr - cr), 0), NULL,
        'Record Marketplace Payment - ' || batch_label
    FROM batches LEFT JOIN body USING (batch_label, country) GROUP BY batch_label, country
)
