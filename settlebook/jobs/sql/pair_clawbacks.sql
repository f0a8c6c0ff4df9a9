-- uses: lines
SELECT c.row_seq, c.country, c.order_id, c.amount, r.row_seq AS reimbursement_row_seq,
    r.amount AS reimbursed, (c.posted_day - r.posted_day)::INT AS days_between,
    CASE WHEN r.row_seq IS NULL THEN 'unpaired' WHEN abs(c.amount) > abs(r.amount) THEN 'excessive'
        ELSE 'covered' END AS status
FROM (FROM lines WHERE amount_description = 'COMPENSATED_CLAWBACK' AND amount IS NOT NULL) c
LEFT JOIN (FROM lines WHERE amount_description = 'REVERSAL_REIMBURSEMENT' AND amount IS NOT NULL) r
    ON r.country = c.country AND r.order_id = c.order_id AND r.sku = c.sku
        AND r.posted_day <= c.posted_day
QUALIFY row_number() OVER (PARTITION BY c.row_seq ORDER BY r.posted_day DESC, r.row_seq DESC) = 1
