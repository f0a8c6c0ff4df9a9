-- uses: summed_lines, component_lines, item_fee_lines, order_customers, journal_sum_check
WITH causes AS (
    SELECT batch_label, country, amount,
        CASE WHEN row_seq IN (SELECT row_seq FROM component_lines)
                THEN if(customer_id IS NULL, 'order', NULL)
            WHEN amount_description IN ('Commission', 'FBAPerUnitFulfillmentFee')
                THEN if(row_seq IN (SELECT row_seq FROM item_fee_lines
                    ANTI JOIN brand_accounts USING (brand)), 'brand', NULL)
            WHEN amount_description IN ('COMPENSATED_CLAWBACK', 'REVERSAL_REIMBURSEMENT') THEN NULL
            WHEN amount_description NOT IN (SELECT amount_description FROM fee_accounts) THEN 'fee'
        END AS cause
    FROM summed_lines LEFT JOIN order_customers USING (order_id)
)
SELECT batch_label, country, difference,
    sum(if(cause = 'order', -c.amount, 0))::DECIMAL(18, 2) AS unmatched_orders,
    sum(if(cause = 'brand', -c.amount, 0))::DECIMAL(18, 2) AS unlisted_brands,
    sum(if(cause = 'fee', -c.amount, 0))::DECIMAL(18, 2) AS unmapped_fees,
    (difference - unmatched_orders - unlisted_brands - unmapped_fees)::DECIMAL(18, 2) AS remainder
FROM journal_sum_check LEFT JOIN causes c USING (batch_label, country)
WHERE journal = 'total'
GROUP BY batch_label, country, difference
