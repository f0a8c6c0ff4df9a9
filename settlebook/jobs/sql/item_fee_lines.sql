-- uses: lines, catalogue
SELECT l.*, c.brand AS listed_brand, coalesce(c.brand, 'Multi-Brand') AS brand,
    c.row_seq IS NOT NULL AS in_catalogue
FROM lines l LEFT JOIN catalogue c USING (sku)
WHERE amount IS NOT NULL AND amount_description IN ('Commission', 'FBAPerUnitFulfillmentFee')
