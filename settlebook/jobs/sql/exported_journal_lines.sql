-- uses: journal_lines, correct_journals
-- The rows of export_journals without line_no, whose order within ties is open.
WITH final_lines AS (
    SELECT * FROM journal_lines WHERE line_kind <> 'clearing'
    UNION ALL BY NAME
    SELECT j.* REPLACE (
        greatest(if(journal = 'JE1', je1_amount, je2_amount), 0) AS debit,
        greatest(-if(journal = 'JE1', je1_amount, je2_amount), 0) AS credit
    )
    FROM journal_lines j JOIN correct_journals USING (batch_label, country)
    WHERE line_kind = 'clearing'
    UNION ALL BY NAME
    SELECT batch_label, country, corrected_journal AS journal, '599' AS account_id,
        levy_debit AS debit, levy_credit AS credit, 'Recon Sum-Check Levy' AS memo
    FROM correct_journals WHERE corrected_journal IS NOT NULL
)
SELECT batch_label, country, journal,
    nullif(batch_label || if(journal = 'JE2', '\JE2', ''), '') AS external_id, account_name,
    account_id, debit, credit, nullif(customer_id, '') AS customer_id, memo, '12' AS department,
    nullif(coalesce(product, 'Corporate'), '') AS product,
    nullif(coalesce(brand, 'Corporate'), '') AS brand,
    nullif(coalesce(technology, 'Corporate'), '') AS technology,
    'B2C : Mainstream Marketplace' AS channel, region_path,
    abs(sum(debit - credit) OVER (PARTITION BY batch_label, country, journal)) < 0.01 AS balanced
FROM final_lines
LEFT JOIN ledger_accounts USING (account_id)
LEFT JOIN market_regions USING (country)
