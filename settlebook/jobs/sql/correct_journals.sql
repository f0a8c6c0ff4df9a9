-- uses: journal_sum_check
WITH checks AS (
    SELECT batch_label, country, t.difference AS d, a.amount AS a1, a.target AS t1, b.amount AS a2,
        b.target AS t2, CASE WHEN d <> 0 THEN if(a.difference <> 0, 'JE1', 'JE2') END AS corrected
    FROM journal_sum_check t
    JOIN journal_sum_check a USING (batch_label, country)
    JOIN journal_sum_check b USING (batch_label, country)
    WHERE t.journal = 'total' AND a.journal = 'JE1' AND b.journal = 'JE2'
)
SELECT batch_label, country, corrected AS corrected_journal,
    if(d > 0, d, 0)::DECIMAL(18, 2) AS levy_debit,
    if(d < 0, -d, 0)::DECIMAL(18, 2) AS levy_credit,
    if(corrected = 'JE1', a1 - d, a1)::DECIMAL(18, 2) AS je1_amount,
    if(corrected = 'JE2', a2 - d, a2)::DECIMAL(18, 2) AS je2_amount,
    (je1_amount - t1)::DECIMAL(18, 2) AS je1_difference,
    (je2_amount - t2)::DECIMAL(18, 2) AS je2_difference
FROM checks
