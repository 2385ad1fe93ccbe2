"""Schemas, keys and relationships for the nine source tables of the online marketplace dataset."""

from cupel.specs import (
    KeyAggregation,
    Dataset,
    DistributionCheck,
    Lookup,
    TimeOrderCheck,
    ForeignKey,
    NormalizationRule,
    TableSpec,
)

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY = "order_estimated_delivery_date"
MILESTONES = (PURCHASED_AT, APPROVED_AT, SHIPPED_AT, DELIVERED_AT)

CATEGORY = "product_category_name"
ENGLISH_CATEGORY = "product_category_name_english"
UNKNOWN_CATEGORY = "unknown"
PRODUCT_SIZES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# The zip, city and state columns of each table that holds addresses.
ADDRESS_COLUMNS = {
    "geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_city",
        "geolocation_state",
    ),
    "customers": ("customer_zip_code_prefix", "customer_city", "customer_state"),
    "sellers": ("seller_zip_code_prefix", "seller_city", "seller_state"),
}

ORDERS = TableSpec(
    "orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        PURCHASED_AT: "timestamp",
        APPROVED_AT: "timestamp",
        SHIPPED_AT: "timestamp",
        DELIVERED_AT: "timestamp",
        ESTIMATED_DELIVERY: "timestamp",
    },
    key=["order_id"],
)

ORDER_ITEMS = TableSpec(
    "order_items",
    {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp",
        "price": "double",
        "freight_value": "double",
    },
    key=["order_id", "order_item_id"],
)

ORDER_PAYMENTS = TableSpec(
    "order_payments",
    {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "double",
    },
    key=["order_id", "payment_sequential"],
)

# One review can cover several orders, so the enforced grain has more columns than the declared key.
ORDER_REVIEWS = TableSpec(
    "order_reviews",
    {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "timestamp",
        "review_answer_timestamp": "timestamp",
    },
    key=["review_id"],
    landing_format="json",
    grain=["review_id", "order_id"],
)

CUSTOMERS = TableSpec(
    "customers",
    {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "int",
        "customer_city": "string",
        "customer_state": "string",
    },
    key=["customer_id"],
)

SELLERS = TableSpec(
    "sellers",
    {
        "seller_id": "string",
        "seller_zip_code_prefix": "int",
        "seller_city": "string",
        "seller_state": "string",
    },
    key=["seller_id"],
)

# The misspelling "lenght" matches the source files.
PRODUCTS = TableSpec(
    "products",
    {
        "product_id": "string",
        CATEGORY: "string",
        "product_name_lenght": "int",
        "product_description_lenght": "int",
        "product_photos_qty": "int",
        "product_weight_g": "int",
        "product_length_cm": "int",
        "product_height_cm": "int",
        "product_width_cm": "int",
    },
    key=["product_id"],
    lookup=Lookup(
        "category_translation",
        on=CATEGORY,
        column=ENGLISH_CATEGORY,
        default=UNKNOWN_CATEGORY,
    ),
)

CATEGORY_TRANSLATION = TableSpec(
    "category_translation",
    {CATEGORY: "string", ENGLISH_CATEGORY: "string"},
    key=[CATEGORY],
    landing_format="json",
)

GEOLOCATION = TableSpec(
    "geolocation",
    {
        "geolocation_zip_code_prefix": "int",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    collapse=KeyAggregation(
        key="geolocation_zip_code_prefix",
        means=["geolocation_lat", "geolocation_lng"],
        modes=["geolocation_city", "geolocation_state"],
        used_by={
            "customers": "customer_zip_code_prefix",
            "sellers": "seller_zip_code_prefix",
        },
    ),
)

# Foreign keys that must resolve for a row to be valid. A product's category translation is optional.
REQUIRED_RELATIONS = (
    ForeignKey("order_items", "order_id", "orders", "order_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
    ForeignKey("order_items", "seller_id", "sellers", "seller_id"),
    ForeignKey("order_payments", "order_id", "orders", "order_id"),
    ForeignKey("order_reviews", "order_id", "orders", "order_id"),
    ForeignKey("orders", "customer_id", "customers", "customer_id"),
)

MARKETPLACE = Dataset(
    tables=[
        ORDERS,
        ORDER_ITEMS,
        ORDER_PAYMENTS,
        ORDER_REVIEWS,
        CUSTOMERS,
        SELLERS,
        PRODUCTS,
        CATEGORY_TRANSLATION,
        GEOLOCATION,
    ],
    relations=[
        *REQUIRED_RELATIONS,
        ForeignKey("products", CATEGORY, "category_translation", CATEGORY),
    ],
    distributions=[
        DistributionCheck("status", "orders", "order_status"),
        DistributionCheck("score", "order_reviews", "review_score"),
    ],
    orderings=[
        TimeOrderCheck(
            "delivered_before_purchase",
            "orders",
            earlier=PURCHASED_AT,
            later=DELIVERED_AT,
        )
    ],
    time_ranges=["orders"],
)

# Normalization rules for known source formats, keyed by data type or column name suffix. A comma followed by
# exactly three digits may be a thousands separator, so it is left unchanged.
_FORMAT_REPAIRS = {
    "int": [NormalizationRule("zero_fraction", r"([+-]?\d+)\.0+")],
    "double": [
        NormalizationRule("decimal_comma", r"([+-]?\d+),(\d{1,2}|\d{4,})", "$1.$2"),
        NormalizationRule("currency_sign", r"\$ ?([+-]?[\d.]+)"),
    ],
    "timestamp": [
        NormalizationRule(
            "day_first", r"(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)", "$3-$2-$1 $4:00"
        )
    ],
    "_g": [NormalizationRule("unit", r"(\d+) ?g")],
    "_cm": [NormalizationRule("unit", r"(\d+) ?cm")],
    "_prefix": [NormalizationRule("full_zip", r"(\d{5})-\d{3}")],
}
FORMAT_REPAIRS = {
    name: _FORMAT_REPAIRS[data_type]
    + _FORMAT_REPAIRS.get("_" + name.rpartition("_")[2], [])
    for spec in MARKETPLACE.tables
    for name, data_type in spec.types.items()
}

# An order update is a full order row as strings, plus three ingestion metadata columns. Among updates to the same
# order, the one with the greatest UPDATE_VERSION is the latest.
UPDATE_SCHEMA = (
    "update_id bigint, received_at timestamp_ntz, extracted_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in ORDERS.columns)
)
UPDATE_VERSION = ("extracted_at", "update_id")
