-- uses: payout_totals, reconcile_orders, exception_report, rma_worklist, journal_sum_check
WITH sizes AS (
    SELECT batch_label, country, count(*) FILTER (kind = 'order') AS order_count,
        count(*) FILTER (kind = 'red') AS red_orders, count(*) FILTER (kind = 'rma') AS rma_orders,
        count(*) FILTER (kind = 'JE1') AS je1_lines, count(*) FILTER (kind = 'JE2') AS je2_lines
    FROM (
        SELECT batch_label, country, 'order' AS kind FROM reconcile_orders
        UNION ALL SELECT batch_label, country, 'red' FROM exception_report
        UNION ALL SELECT batch_label, country, 'rma' FROM rma_worklist
        UNION ALL SELECT batch_label, country, journal FROM journal_lines
    ) GROUP BY ALL
), checks AS (
    SELECT batch_label, country, max(amount) FILTER (journal = 'JE1') AS je1_amount,
        max(amount) FILTER (journal = 'JE2') AS je2_amount,
        max(target) FILTER (journal = 'total') AS statement_total,
        max(difference) FILTER (journal = 'total') AS difference
    FROM journal_sum_check GROUP BY ALL
)
SELECT batch_label, country, region_path, currency, payout, order_count, red_orders, rma_orders,
    je1_lines, je2_lines, je1_amount, je2_amount, statement_total, difference
FROM payout_totals
JOIN sizes USING (batch_label, country)
JOIN checks USING (batch_label, country)
LEFT JOIN market_regions USING (country)
