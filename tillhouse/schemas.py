"""Schemas for the Bronze, Silver and Gold tables, and the merge key of each feed.

Schemas are never inferred from files. All timestamps are wall-clock times without a time zone.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

_STRING = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()


def _schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from `bases` followed by `columns`. Repeating a column overrides its type."""
    types = {field.name: field.dataType for base in bases for field in base} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The fields of a POS CSV record, in file order.
POS_FIELDS = _schema(
    transaction_id=_STRING,
    store_id=_STRING,
    store_name=_STRING,
    store_city=_STRING,
    store_region=_STRING,
    cashier_id=_STRING,
    customer_id=_STRING,
    transaction_date=_DATE,
    transaction_time=_STRING,
    product_sku=_STRING,
    product_name=_STRING,
    category=_STRING,
    subcategory=_STRING,
    quantity=_INT,
    unit_price=_DOUBLE,
    discount_pct=_INT,
    total_amount=_DOUBLE,
    payment_method=_STRING,
    loyalty_points=_INT,
)

# The fields of a sensor event that are extracted into top-level columns.
EVENT_FIELDS = _schema(
    event_id=_STRING,
    event_type=_STRING,
    store_id=_STRING,
    store_name=_STRING,
    events_ts=_TIMESTAMP,
    device_id=_STRING,
)

# The fields of a purchase order.
ORDER_FIELDS = _schema(
    order_id=_STRING,
    order_date=_TIMESTAMP,
    store_id=_STRING,
    store_city=_STRING,
    supplier_id=_STRING,
    supplier_name=_STRING,
    supplier_city=_STRING,
    product_sku=_STRING,
    category=_STRING,
    quantity_ordered=_INT,
    quantity_received=_INT,
    unit_cost=_DOUBLE,
    total_cost=_DOUBLE,
    order_status=_STRING,
    expected_delivery=_DATE,
    actual_delivery=_DATE,
    warehouse_id=_STRING,
    lead_time_days=_INT,
    is_late=_BOOLEAN,
)

# Maximum length, in characters, of each string field of a purchase order.
ORDER_TEXT_LIMITS = {
    "order_id": 20,
    "store_id": 20,
    "store_city": 50,
    "supplier_id": 25,
    "supplier_name": 150,
    "supplier_city": 50,
    "product_sku": 50,
    "category": 60,
    "order_status": 30,
    "warehouse_id": 25,
}

# Purchase order statuses, in lower case.
OPEN_STATUSES = ("pending", "shipped", "delayed")
ORDER_STATUSES = (*OPEN_STATUSES, "delivered")

# The purchase order schema as written by the exporter.
ORDER_EXPORT = _schema(
    ORDER_FIELDS,
    order_date=_STRING,
    quantity_ordered=_BIGINT,
    quantity_received=_DOUBLE,
    unit_cost=DecimalType(12, 2),
    expected_delivery=_STRING,
    actual_delivery=_STRING,
    lead_time_days=_BIGINT,
)

PACKED_TEXT_FILE = _schema(source_file=_STRING, landed_at=_TIMESTAMP, file_text=_STRING)
PACKED_ORDER = _schema(
    ORDER_EXPORT, source_file=_STRING, landed_at=_TIMESTAMP, row_no=_INT
)
LANDING_LISTING = _schema(
    source_file=_STRING, size_bytes=_BIGINT, modified_at=_TIMESTAMP
)

POS_LOAD_COLUMNS = _schema(load_ts=_TIMESTAMP, source_file=_STRING)
BRONZE_POS = _schema(POS_FIELDS, POS_LOAD_COLUMNS)
BRONZE_IOT = _schema(
    EVENT_FIELDS, raw_payload=_STRING, source_file=_STRING, loaded_at=_TIMESTAMP
)
BRONZE_DOCUMENTS = _schema(raw_col=VariantType())
BRONZE_ERP = _schema(
    ORDER_FIELDS, source_file=_STRING, load_time=_TIMESTAMP, row_no=_INT
)

QUARANTINE = _schema(
    source_file=_STRING,
    record_no=_BIGINT,
    reason=_STRING,
    raw_record=_STRING,
    loaded_at=_TIMESTAMP,
)
LOAD_HISTORY = _schema(
    source_file=_STRING,
    landed_at=_TIMESTAMP,
    loaded_at=_TIMESTAMP,
    rows_loaded=_BIGINT,
    rows_quarantined=_BIGINT,
)

# Corrections for quarantined records: a POS line, a whole sensor file, or an order.
REPAIRS = _schema(
    repair_id=_BIGINT,
    feed=_STRING,
    source_file=_STRING,
    repaired_at=_TIMESTAMP,
    record_no=_INT,
    record_text=_STRING,
    order_record=ORDER_EXPORT,
)

# CDC metadata columns that precede each row image in a change feed.
CHANGE_COLUMNS = _schema(change_id=_BIGINT, change_action=_STRING, is_update=_BOOLEAN)

SALES = _schema(BRONZE_POS, transactions_ts=_TIMESTAMP, line_total=_DOUBLE)
READINGS = _schema(
    EVENT_FIELDS,
    firmware=_STRING,
    battery_pct=_INT,
    store_floor_sensor=_INT,
    sensor=_STRING,
    sensor_value=_DOUBLE,
    sensor_unit=_STRING,
    source_file=_STRING,
    loaded_at=_TIMESTAMP,
)
ORDERS = _schema(ORDER_FIELDS, source_file=_STRING, load_time=_TIMESTAMP)

# Bronze columns that form the sort key for the versions of an order.
ORDER_VERSION = _schema(load_time=_TIMESTAMP, source_file=_STRING, row_no=_INT)

# Audit columns on stored Silver rows: the write time and the merge batch that inserted the row.
_MERGE_COLUMNS = _schema(processing_time=_TIMESTAMP, batch_no=_BIGINT)
SILVER_POS = _schema(SALES, _MERGE_COLUMNS)
SILVER_IOT = _schema(READINGS, _MERGE_COLUMNS)
SILVER_ERP = _schema(ORDERS, _MERGE_COLUMNS, version=ORDER_VERSION)
DISTINCT_EVENTS = _schema(
    BRONZE_IOT, copies=_BIGINT, conflicting=_BOOLEAN, first_loaded=_TIMESTAMP
)

GOLD_DAILY_SALES = _schema(
    report_date=_DATE,
    store_region=_STRING,
    store_city=_STRING,
    store_name=_STRING,
    store_id=_STRING,
    category=_STRING,
    total_revenue_generated=_DOUBLE,
    total_units_sold=_BIGINT,
    total_transaction_done=_BIGINT,
    average_cart_size=_DOUBLE,
    total_unique_customer=_BIGINT,
    date_update=_DATE,
)
GOLD_GROSS_MARGIN = _schema(
    store_id=_STRING,
    store_name=_STRING,
    category=_STRING,
    total_revenue_generated=_DOUBLE,
    total_cost_generated=_DOUBLE,
    gross_profit_margin=_DOUBLE,
    gross_margin_percentage=_DOUBLE,
    number_of_units_sold=_BIGINT,
    unique_customer_id=_BIGINT,
)

# Maps each sensor in the sensor mart to its daily average column.
SENSOR_COLUMNS = {
    "footfall": "avg_footfall",
    "weight_kg": "avg_weight",
    "temp_c": "avg_temp",
    "power_kw": "avg_power",
    "humidity_pct": "avg_humidity",
}
GOLD_SENSOR_PIVOT = _schema(
    event_date=_DATE,
    store_id=_STRING,
    store_name=_STRING,
    **dict.fromkeys(SENSOR_COLUMNS.values(), _DOUBLE),
)


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed definition. `key` is the merge key; its uniqueness is not enforced."""

    name: str
    key: str
    load_time: str
    business_time: str
    bronze: StructType
    silver: StructType


POS = Feed(
    "pos", "transaction_id", "load_ts", "transaction_date", BRONZE_POS, SILVER_POS
)
IOT = Feed("iot", "event_id", "loaded_at", "events_ts", BRONZE_IOT, SILVER_IOT)
ERP = Feed("erp", "order_id", "load_time", "order_date", BRONZE_ERP, SILVER_ERP)
FEEDS = (POS, IOT, ERP)

# The monetary amount column of each feed that has one.
MONEY_COLUMNS = {POS: "total_amount", ERP: "total_cost"}
