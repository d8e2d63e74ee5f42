"""Fixed schemas of the shop's tables.

Every reader in the library applies one of these instead of inferring a
schema: inference over JSON turns the cart map into a struct with one field
per product id, and over Parquet it would silently accept drifted types.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _fields(*pairs):
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


SUBCATEGORY = _fields(
    ("subcategory_id", StringType()),
    ("name", StringType()),
    ("profit_margin", DoubleType()),
)

CATEGORIES = _fields(
    ("category_id", StringType()),
    ("name", StringType()),
    ("subcategories", ArrayType(SUBCATEGORY)),
)

PRICE_POINT = _fields(("price", MONEY), ("date", TimestampNTZType()))

PRODUCTS = _fields(
    ("product_id", StringType()),
    ("name", StringType()),
    ("category_id", StringType()),
    ("base_price", MONEY),
    ("current_stock", IntegerType()),
    ("is_active", BooleanType()),
    ("price_history", ArrayType(PRICE_POINT)),
    ("creation_date", TimestampNTZType()),
)

SHOPPER_GEO = _fields(
    ("city", StringType()), ("state", StringType()), ("country", StringType())
)

SHOPPERS = _fields(
    ("user_id", StringType()),
    ("geo_data", SHOPPER_GEO),
    ("registration_date", TimestampNTZType()),
    ("last_active", TimestampNTZType()),
)

ORDER_LINE = _fields(
    ("product_id", StringType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
    ("subtotal", MONEY),
)

PURCHASES = _fields(
    ("transaction_id", StringType()),
    ("session_id", StringType()),
    ("user_id", StringType()),
    ("timestamp", TimestampNTZType()),
    ("items", ArrayType(ORDER_LINE)),
    ("subtotal", MONEY),
    ("discount", MONEY),
    ("total", MONEY),
    ("payment_method", StringType()),
    ("status", StringType()),
)

SESSION_GEO = _fields(
    ("city", StringType()),
    ("state", StringType()),
    ("country", StringType()),
    ("ip_address", StringType()),
)

DEVICE = _fields(("type", StringType()), ("os", StringType()), ("browser", StringType()))

PAGE_VIEW = _fields(
    ("timestamp", TimestampNTZType()),
    ("page_type", StringType()),
    ("product_id", StringType()),
    ("category_id", StringType()),
    ("view_duration", IntegerType()),
)

CART_ENTRY = _fields(("quantity", IntegerType()), ("price", MONEY))

# One stored browsing session as exported by the site.
SESSION_DOCUMENT = _fields(
    ("session_id", StringType()),
    ("user_id", StringType()),
    ("start_time", TimestampNTZType()),
    ("end_time", TimestampNTZType()),
    ("duration_seconds", IntegerType()),
    ("geo_data", SESSION_GEO),
    ("device_profile", DEVICE),
    ("viewed_products", ArrayType(StringType())),
    ("page_views", ArrayType(PAGE_VIEW)),
    ("cart_contents", MapType(StringType(), CART_ENTRY)),
    ("conversion_status", StringType()),
    ("referrer", StringType()),
)

WEB_SESSIONS = StructType(SESSION_DOCUMENT.fields + [StructField("source_file", StringType(), True)])

PAGE_HITS = _fields(
    ("hit_id", LongType()),
    ("visitor_id", StringType()),
    ("user_id", StringType()),
    ("event_time", TimestampNTZType()),
    ("received_at", TimestampNTZType()),
    ("event_type", StringType()),
    ("page_type", StringType()),
    ("product_id", StringType()),
    ("category_id", StringType()),
    ("quantity", IntegerType()),
    ("amount", MONEY),
    ("url", StringType()),
    ("device_type", StringType()),
    ("referrer", StringType()),
)

SESSION_EXPORTS = _fields(
    ("file_name", StringType()), ("line_no", IntegerType()), ("body", StringType())
)

ORDER_STATUS_CHANGES = _fields(
    ("change_id", LongType()),
    ("transaction_id", StringType()),
    ("status", StringType()),
    ("changed_at", TimestampNTZType()),
    ("amount", MONEY),
)

# Page views of a newer collector that tags hits with the stored session.
SESSION_HITS = _fields(
    ("hit_id", LongType()),
    ("session_id", StringType()),
    ("visitor_id", StringType()),
    ("user_id", StringType()),
    ("event_time", TimestampNTZType()),
    ("received_at", TimestampNTZType()),
    ("page_type", StringType()),
    ("product_id", StringType()),
)

TABLES = {
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "shoppers": SHOPPERS,
    "purchases": PURCHASES,
    "web_sessions": WEB_SESSIONS,
    "page_hits": PAGE_HITS,
    "session_exports": SESSION_EXPORTS,
    "order_status_changes": ORDER_STATUS_CHANGES,
    "session_hits": SESSION_HITS,
}

# Key column of each raw table, used by the load checks and quality report.
TABLE_KEYS = {
    "categories": "category_id",
    "products": "product_id",
    "shoppers": "user_id",
    "purchases": "transaction_id",
    "web_sessions": "session_id",
    "page_hits": "hit_id",
}
