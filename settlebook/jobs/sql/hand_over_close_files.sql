-- uses: exported_journal_lines, rma_worklist, rma_upload, publish_reports, reconcile_orders
SELECT batch_label, country, output,
    output || ' ' || regexp_replace(batch_label, '[^A-Za-z0-9 .-]', '_', 'g') || '.csv' AS file_name,
    row_count, control_total::DECIMAL(18, 2) AS control_total,
    booked_total::DECIMAL(18, 2) AS booked_total
FROM (
    SELECT batch_label, country, replace(journal, 'JE', 'journal_entry') AS output,
        count(*) AS row_count, sum(debit) AS control_total, NULL AS booked_total
    FROM exported_journal_lines GROUP BY ALL
    UNION ALL
    SELECT batch_label, country, 'manual_RMA_entry', count(*), sum(delta), sum(sale + credit)
    FROM rma_worklist GROUP BY ALL
    UNION ALL
    SELECT batch_label, country, 'RMA_CSV_upload', count(*), NULL, NULL FROM rma_upload GROUP BY ALL
    UNION ALL
    SELECT batch_label, country,
        CASE report WHEN 'reconciliation' THEN 'Recon Summary'
            WHEN 'red_deltas' THEN 'Red Deltas Report'
            WHEN 'unmatched_principals' THEN 'Principals Missing Internal IDs'
            WHEN 'fees' THEN 'Overall Fees Summary'
            ELSE 'Brand Comm. & Fulfil. Fees' END,
        row_count, control_total,
        (SELECT sum(sale + credit) FROM reconcile_orders o
            WHERE o.batch_label = r.batch_label AND o.country = r.country
                AND (report = 'reconciliation' OR report = 'red_deltas' AND tier = 'red'))
    FROM publish_reports r
)
