-- uses: reconcile_orders, exception_report, unmatched_principals, fee_summary, brand_fee_summary
SELECT batch_label, country, report, count(*) AS row_count,
    coalesce(sum(value), 0)::DECIMAL(18, 2) AS control_total
FROM (
    SELECT batch_label, country, 'reconciliation' AS report, delta AS value FROM reconcile_orders
    UNION ALL SELECT batch_label, country, 'red_deltas', delta FROM exception_report
    UNION ALL SELECT batch_label, country, 'unmatched_principals', amount FROM unmatched_principals
    UNION ALL SELECT batch_label, country, 'fees', if(is_total, 0, amount) FROM fee_summary
    UNION ALL
    SELECT batch_label, country, 'brand_fees', if(is_total, 0, grand_total) FROM brand_fee_summary
) GROUP BY ALL
