"""Domain constants for settlement statements, ERP exports and accounting close outputs."""

# A batch is one accounting period of one marketplace country.
BATCH = ("batch_label", "country")
BATCH_ORDER = (*BATCH, "order_id")

# Statement file fields. The file header uses hyphens instead of underscores.
STATEMENT_FIELDS = (
    "settlement_id",
    "total_amount",
    "currency",
    "transaction_type",
    "order_id",
    "amount_type",
    "amount_description",
    "amount",
    "posted_date",
    "sku",
)

# Statement transaction types and amount types.
ORDER = "Order"
REFUND = "Refund"
ITEM_PRICE = "ItemPrice"
PROMOTION = "Promotion"
WITHHELD_TAX = "ItemWithheldTax"

# SQL predicate for revenue lines, as opposed to charges. Never evaluates to null.
IS_REVENUE = f"coalesce(amount_type IN ('{ITEM_PRICE}', '{PROMOTION}'), false)"

# Statement amount descriptions that get special handling in the close.
PRINCIPAL = "Principal"
FACILITATOR_TAX = "MarketplaceFacilitatorTax-Principal"
COMMISSION = "Commission"
FULFILLMENT = "FBAPerUnitFulfillmentFee"
CLAWBACK = "COMPENSATED_CLAWBACK"
REIMBURSEMENT = "REVERSAL_REIMBURSEMENT"
RESERVE_HELD = "Reserve Held"
RESERVE_RELEASED = "Reserve Released"
ITEM_FEES = (COMMISSION, FULFILLMENT)
INVENTORY_CLAIMS = (CLAWBACK, REIMBURSEMENT)
CHARGED_TAXES = ("Tax", "ShippingTax", "GiftWrapTax")

# Amount descriptions that make up an order's value, keyed by the column they are summed into.
COMPONENTS = {
    "principal": PRINCIPAL,
    "shipping": "Shipping",
    "tax": "Tax",
    "shipping_tax": "ShippingTax",
    "gift_wrap": "GiftWrap",
    "gift_wrap_tax": "GiftWrapTax",
    "goodwill": "Goodwill",
    "facilitator_tax": FACILITATOR_TAX,
}

# ERP document types.
PAYMENT = "Payment"
CUSTOMER_REFUND = "Customer Refund"
SALES_ORDER = "Sales Order"
CASH_SALE = "Cash Sale"
CREDIT_MEMO = "Credit Memo"

# Ledger dimensions for amounts that cannot be attributed to a single product.
CORPORATE = "Corporate"
MULTI_BRAND = "Multi-Brand"

# Order reconciliation tiers: exact match, within tolerance, or outside tolerance.
EXACT = "exact"
WHITE = "white"
RED = "red"

PAYMENT_JOURNAL = "JE1"
FEE_JOURNAL = "JE2"
