-- uses: lines
SELECT * FROM lines
WHERE amount_description IN
        ('Principal', 'Shipping', 'Tax', 'ShippingTax', 'GiftWrap', 'GiftWrapTax', 'Goodwill')
    OR (amount_description = 'MarketplaceFacilitatorTax-Principal' AND country = 'US')
