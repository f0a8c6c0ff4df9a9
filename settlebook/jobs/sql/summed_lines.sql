-- uses: lines
SELECT * FROM lines
WHERE amount IS NOT NULL AND amount_type IS NOT NULL AND transaction_type IS NOT NULL
    AND amount_description IS NOT NULL
