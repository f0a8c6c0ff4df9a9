-- uses: lines, catalogue, reconcile_orders
WITH placed AS (
    SELECT l.row_seq, batch_label, country, amount, order_id, amount_type, transaction_type,
        amount_description AS kind, coalesce(c.brand, 'Multi-Brand') AS fee_brand, o.tier,
        b.account_id AS brand_account, f.account_id AS fee_account,
        kind IN ('Principal', 'Shipping', 'Tax', 'ShippingTax', 'GiftWrap', 'GiftWrapTax',
                'Goodwill')
            OR kind = 'MarketplaceFacilitatorTax-Principal' AND country = 'US' AS is_component,
        amount_type IS NULL OR transaction_type IS NULL OR kind IS NULL AS is_incomplete
    FROM lines l
    LEFT JOIN reconcile_orders o USING (batch_label, country, order_id)
    LEFT JOIN catalogue c USING (sku)
    LEFT JOIN fee_accounts f USING (amount_description)
    LEFT JOIN brand_accounts b ON b.brand = coalesce(c.brand, 'Multi-Brand')
    WHERE amount IS NOT NULL
), routed AS (
    SELECT *,
        CASE WHEN is_component AND tier IS NOT NULL THEN 'order'
            WHEN kind = 'Commission' AND brand_account IS NOT NULL THEN 'commission'
            WHEN kind = 'FBAPerUnitFulfillmentFee' AND brand_account IS NOT NULL THEN 'fulfillment'
            WHEN kind IN ('Commission', 'FBAPerUnitFulfillmentFee') THEN 'unlisted_brand'
            WHEN kind = 'COMPENSATED_CLAWBACK' THEN 'clawback'
            WHEN kind = 'REVERSAL_REIMBURSEMENT' THEN 'reimbursement'
            WHEN fee_account IS NOT NULL AND NOT is_incomplete THEN 'corporate'
            WHEN is_component THEN 'no_customer'
            WHEN is_incomplete THEN 'incomplete'
            ELSE 'unmapped'
        END AS route
    FROM placed
)
SELECT row_seq, batch_label, country, amount,
    CASE WHEN route = 'order' THEN 'JE1'
        WHEN route NOT IN ('unlisted_brand', 'no_customer', 'incomplete', 'unmapped') THEN 'JE2'
    END AS journal,
    route,
    CASE WHEN route = 'order' THEN min(row_seq) OVER same_order
        WHEN route IN ('commission', 'fulfillment') THEN min(row_seq) OVER same_brand
        WHEN route IN ('clawback', 'reimbursement') THEN row_seq
        WHEN route = 'corporate' THEN min(row_seq) OVER same_kind
    END AS posting_ref,
    CASE WHEN route = 'order' THEN tier END AS tier,
    CASE route WHEN 'commission' THEN brand_account WHEN 'fulfillment' THEN '512'
        WHEN 'clawback' THEN '54' WHEN 'reimbursement' THEN '54' WHEN 'corporate' THEN fee_account
    END AS account_id,
    CASE WHEN route IN ('commission', 'fulfillment') THEN -abs(sum(amount) OVER same_brand)
        WHEN route = 'clawback' THEN -abs(amount)
        WHEN route = 'reimbursement' THEN abs(amount)
        WHEN route = 'corporate' THEN sum(amount) OVER same_kind
    END::DECIMAL(18, 2) AS posted
FROM routed
WINDOW same_order AS (PARTITION BY batch_label, country, route, order_id),
    same_brand AS (PARTITION BY batch_label, country, route, fee_brand),
    same_kind AS (PARTITION BY batch_label, country, amount_type, transaction_type, kind)
