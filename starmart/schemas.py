"""Declared warehouse tables: column types, keys, length limits and defaults.

Surrogate keys are bigint, money is decimal, timestamps are UTC instants and
``date_key`` is the yyyyMMdd integer of a day.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

DIM_CUSTOMER = (
    "customer_key bigint, customer_id string, name string, email string, phone string, "
    "segment string, lifetime_value decimal(15,2), acquisition_channel string, "
    "address_line1 string, city string, state string, country string, postal_code string, "
    "effective_date date, expiry_date date, is_current boolean, version int, "
    "created_at timestamp, updated_at timestamp"
)

DIM_PRODUCT = (
    "product_key bigint, product_id string, sku string, name string, description string, "
    "category string, subcategory string, brand string, supplier string, "
    "unit_cost decimal(10,2), unit_price decimal(10,2), margin_percent decimal(5,2), "
    "weight decimal(10,2), dimensions string, is_active boolean, launch_date date, "
    "discontinue_date date, created_at timestamp, updated_at timestamp"
)

DIM_LOCATION = (
    "location_key bigint, location_id string, location_name string, location_type string, "
    "address_line1 string, city string, state string, country string, postal_code string, "
    "latitude decimal(10,8), longitude decimal(11,8), region string, timezone string, "
    "is_active boolean, opened_date date, closed_date date, created_at timestamp"
)

FACT_SALES = (
    "sales_key bigint, transaction_id string, date_key int, customer_key bigint, "
    "product_key bigint, location_key bigint, quantity int, unit_price decimal(10,2), "
    "discount_amount decimal(10,2), tax_amount decimal(10,2), total_amount decimal(12,2), "
    "cost_amount decimal(12,2), profit_amount decimal(12,2), order_number string, "
    "payment_method string, shipping_method string, created_at timestamp"
)

SALES_RAW = (
    "transaction_id string, order_date date, customer_id string, product_id string, "
    "location_id string, quantity int, unit_price decimal(10,2), discount_amount decimal(10,2), "
    "tax_amount decimal(10,2), total_amount decimal(12,2), order_number string, "
    "payment_method string, load_seq bigint, received_at timestamp"
)

CUSTOMER_CHANGES = (
    "customer_id string, name string, email string, segment string, city string, "
    "state string, change_seq bigint, changed_at timestamp"
)

INVENTORY_SNAPSHOTS = (
    "inventory_key bigint, snapshot_date_key int, product_key bigint, location_key bigint, "
    "quantity_on_hand int, quantity_reserved int, reorder_point int, reorder_quantity int, "
    "unit_cost decimal(10,2), last_count_date date, created_at timestamp"
)

WEB_EVENTS = (
    "event_id string, customer_id string, event_type string, page_url string, "
    "referrer_url string, session_id string, device_type string, browser string, os string, "
    "duration_seconds int, scroll_depth_percent int, event_metadata string, "
    "event_timestamp timestamp, received_at timestamp"
)

EMPLOYEES = "id bigint, name string, manager_id bigint"

PRODUCTS = "id bigint, name string, description string, metadata string"

TABLES: dict[str, str] = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_location": DIM_LOCATION,
    "fact_sales": FACT_SALES,
    "sales_raw": SALES_RAW,
    "customer_changes": CUSTOMER_CHANGES,
    "inventory_snapshots": INVENTORY_SNAPSHOTS,
    "web_events": WEB_EVENTS,
    "employees": EMPLOYEES,
    "products": PRODUCTS,
}

# Fact columns that the loads compute; the stored fact has two more: shipping_method,
# which staging does not carry, and created_at, stamped on insert.
FACT_SALES_COLUMNS = [
    "sales_key", "transaction_id", "date_key", "customer_key", "product_key", "location_key",
    "quantity", "unit_price", "discount_amount", "tax_amount", "total_amount",
    "cost_amount", "profit_amount", "order_number", "payment_method",
]

STORED_FACT_COLUMNS = [*FACT_SALES_COLUMNS, "shipping_method", "created_at"]

# Declared maximum string lengths, in characters.
SALES_RAW_LENGTHS = {
    "transaction_id": 100, "order_number": 100,
    "customer_id": 50, "product_id": 50, "location_id": 50, "payment_method": 50,
}
SALES_RAW_REQUIRED = ["transaction_id", "order_date", "quantity", "unit_price", "total_amount"]

WEB_EVENTS_LENGTHS = {
    "event_id": 100, "session_id": 100,
    "event_type": 50, "device_type": 50, "browser": 50, "os": 50,
    "page_url": 500, "referrer_url": 500,
}
WEB_EVENTS_REQUIRED = ["event_id", "event_type", "event_timestamp"]

# Primary and unique keys of the warehouse tables, checked for repeats.
UNIQUE_KEYS: list[tuple[str, list[str]]] = [
    ("dim_customer", ["customer_key"]),
    ("dim_customer", ["customer_id", "version"]),
    ("dim_product", ["product_key"]),
    ("dim_product", ["product_id"]),
    ("dim_location", ["location_key"]),
    ("dim_location", ["location_id"]),
    ("fact_sales", ["sales_key"]),
    ("fact_sales", ["transaction_id"]),
    ("inventory_snapshots", ["inventory_key"]),
    ("inventory_snapshots", ["snapshot_date_key", "product_key", "location_key"]),
    ("web_events", ["event_id"]),
]

# The calendar that date keys must fall in.
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2030-12-31"


def struct_type(table: str) -> StructType:
    return StructType.fromDDL(TABLES[table])
