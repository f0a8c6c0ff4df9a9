-- uses: lines, clean_statement_skus, catalogue
WITH branded AS (
    SELECT l.batch_label, l.country, amount_description, (amount * 100)::HUGEINT AS cents,
        CASE WHEN s.sku IS NOT NULL THEN coalesce(brand, 'Multi-Brand') END AS brand
    FROM lines l JOIN clean_statement_skus s USING (row_seq) LEFT JOIN catalogue c ON c.sku = s.sku
    WHERE amount IS NOT NULL
), weights AS (
    SELECT batch_label, country, brand, sum(cents) AS weight,
        sum(sum(cents)) OVER (PARTITION BY batch_label, country) AS all_weights
    FROM branded WHERE amount_description = 'Principal' AND brand IS NOT NULL
    GROUP BY batch_label, country, brand HAVING sum(cents) > 0
), fees AS (
    SELECT batch_label, country, account_id, brand, sum(cents) AS cents
    FROM branded JOIN fee_accounts USING (amount_description)
    WHERE account_id NOT IN ('742', '1390', '1611') GROUP BY ALL
), cut AS (
    SELECT batch_label, country, account_id, coalesce(w.brand, 'Corporate') AS brand, cents,
        coalesce(cents * weight // all_weights, cents) AS share,
        abs(cents * weight % all_weights) AS remainder
    FROM fees f LEFT JOIN weights w USING (batch_label, country) WHERE f.brand IS NULL
), parts AS (
    SELECT batch_label, country, account_id, brand, 0 AS direct, share + if(
        row_number() OVER (account ORDER BY remainder DESC, brand)
            <= abs(cents - sum(share) OVER account), sign(cents), 0) AS allocated
    FROM cut WINDOW account AS (PARTITION BY batch_label, country, account_id)
    UNION ALL SELECT *, 0 FROM fees WHERE brand IS NOT NULL
)
SELECT batch_label, country, account_id, brand,
    (sum(direct)::BIGINT * 0.01)::DECIMAL(18, 2) AS direct,
    (sum(allocated)::BIGINT * 0.01)::DECIMAL(18, 2) AS allocated,
    (sum(direct + allocated)::BIGINT * 0.01)::DECIMAL(18, 2) AS total
FROM parts GROUP BY ALL HAVING sum(direct) <> 0 OR sum(allocated) <> 0
