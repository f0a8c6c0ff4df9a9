-- uses: journal_lines, batches
SELECT country, period, account_id, account_name, sum(debit)::DECIMAL(18, 2) AS debit,
    sum(credit)::DECIMAL(18, 2) AS credit,
    sum(sum(debit - credit)) OVER (PARTITION BY country, account_id ORDER BY period)::DECIMAL(18, 2)
        AS balance
FROM journal_lines
JOIN batches USING (batch_label, country)
LEFT JOIN ledger_accounts USING (account_id)
WHERE period IS NOT NULL
GROUP BY country, period, account_id, account_name
