-- uses: summed_lines
SELECT batch_label, country, amount_description, sum(amount)::DECIMAL(18, 2) AS amount
FROM summed_lines ANTI JOIN fee_accounts USING (amount_description) GROUP BY ALL
