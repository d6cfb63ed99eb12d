"""Fixed schemas, keys and business constants of the delivery warehouse.

Everything here is plain data: Spark ``StructType``s for the extract, the
normalized layer and the marts, plus the literal values the business rules
depend on. Russian literals are data and must stay byte-exact.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import types as T

# Cities recognised in a store address, tried in this order (first match wins),
# and the value used when none matches.
CITY_KEYWORDS = ("Москва", "Санкт-Петербург", "Казань")
UNKNOWN_CITY = "Неизвестно"

# The two canonical payment types: paid upfront, and pay the courier on delivery.
# Any raw spelling whose lower-cased text contains PAY_UPFRONT_MARKER is upfront.
PAY_UPFRONT = "Сразу"
PAY_ON_DELIVERY = "постоплата курьеру"
PAY_UPFRONT_MARKER = "сразу"
PAYMENT_TYPES = (PAY_UPFRONT, PAY_ON_DELIVERY)

# Cancellation reasons that count as the service's own fault: app error, payment problems.
SERVICE_ERROR_REASONS = ("Ошибка приложения", "Проблемы с оплатой")

# Share of revenue booked as profit under the default margin rule.
DEFAULT_MARGIN = "0.3"

# Default load stamp and report date of a daily run.
DEFAULT_RUN_TS = datetime(2025, 3, 2, 0, 0, 0)
DEFAULT_AS_OF = datetime(2025, 1, 1, 0, 0, 0)
DEFAULT_RECENT_DAYS = 30


_SIMPLE_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(), "date": T.DateType(), "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def _fields(spec: str) -> T.StructType:
    """A nullable StructType from a ``name type, name type`` column list of simple types."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(type_name.strip()), True))
    return T.StructType(fields)


# The wide extract as the loader receives it: 25 nullable columns in this order.
RAW_COLUMNS_DDL = (
    "order_id bigint, user_id bigint, user_phone string, address_text string, "
    "created_at timestamp_ntz, paid_at timestamp_ntz, delivery_started_at timestamp_ntz, "
    "delivered_at timestamp_ntz, canceled_at timestamp_ntz, payment_type string, "
    "item_id bigint, item_title string, item_category string, item_quantity int, "
    "item_price decimal(10,2), item_canceled_quantity int, item_replaced_id bigint, "
    "order_discount decimal(5,2), item_discount decimal(5,2), "
    "order_cancellation_reason string, driver_id bigint, driver_phone string, "
    "delivery_cost decimal(10,2), store_id bigint, store_address string"
)
RAW_SCHEMA = _fields(RAW_COLUMNS_DDL)
RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)

# The thirteen order-level columns of the extract, in extract order.
ORDER_COLUMNS = (
    "order_id", "user_id", "store_id", "address_text", "created_at", "paid_at",
    "delivery_started_at", "delivered_at", "canceled_at", "payment_type",
    "order_discount", "order_cancellation_reason", "delivery_cost",
)
STATUS_COLUMNS = ("paid_at", "delivery_started_at", "delivered_at", "canceled_at")

ORDERS_SCHEMA = _fields(
    "order_id bigint, user_id bigint, store_id bigint, address_text string, "
    "created_at timestamp_ntz, paid_at timestamp_ntz, delivery_started_at timestamp_ntz, "
    "delivered_at timestamp_ntz, canceled_at timestamp_ntz, payment_type string, "
    "order_discount decimal(5,2), order_cancellation_reason string, "
    "delivery_cost decimal(10,2), created_at_meta timestamp_ntz"
)
ORDERS_OUTPUT_COLUMNS = tuple(f.name for f in ORDERS_SCHEMA.fields)

# Normalized layer: table name -> (key columns, load-stamp column).
NORMALIZED_KEYS = {
    "users": ("user_id",),
    "stores": ("store_id",),
    "items": ("item_id",),
    "drivers": ("driver_id",),
    "orders": ("order_id",),
    "order_items": ("order_item_id",),
    "delivery_history": ("delivery_id",),
}
NORMALIZED_TABLES = tuple(NORMALIZED_KEYS)

# The warehouse snapshot tables and the normalized table each one holds.
WAREHOUSE_TABLES = {
    "users": "wh_users",
    "stores": "wh_stores",
    "items": "wh_products",
    "drivers": "wh_couriers",
    "orders": "wh_orders",
    "order_items": "wh_order_lines",
    "delivery_history": "wh_delivery_history",
}

# Comments written with each published table.
TABLE_COMMENTS = {
    "users": "Customers, one phone per user",
    "stores": "Stores, one address per store",
    "items": "Items, one title and category per item",
    "drivers": "Couriers, one phone per courier",
    "orders": "Orders with lifecycle times, payment type and delivery cost",
    "order_items": "Order lines, one per order and item",
    "delivery_history": "Couriers assigned to each order",
    "orders_daily": "Daily store mart: orders, customers, money and courier activity",
    "product_sales_daily": "Daily product mart per store and item with best and worst sellers",
}
