"""Builders for synthetic test rows and files. Pass only the fields that need overriding."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import CHANGE_COLUMNS, ORDER_FIELDS, POS_FIELDS, Feed

DAY = date(2025, 3, 3)
HEADER = ",".join(POS_FIELDS.names)


def day(offset: int) -> date:
    return DAY + timedelta(offset)


def timestamp_at_minute(offset: float) -> datetime:
    """Return the start of `DAY` plus `offset` minutes. Merge batches start at even offsets."""
    return datetime(DAY.year, DAY.month, DAY.day) + timedelta(minutes=offset)


def sale(transaction_id: str | None = "T1", loaded: float = 0, **fields) -> dict:
    return {
        "transaction_id": transaction_id,
        "store_id": "S1",
        "store_name": "Harbour",
        "store_city": "Port",
        "store_region": "North",
        "cashier_id": "K1",
        "customer_id": "C1",
        "transaction_date": DAY,
        "transaction_time": "10:20:30",
        "product_sku": "P1",
        "product_name": "Tea",
        "category": "Food",
        "subcategory": "Drinks",
        "quantity": 2,
        "unit_price": 5.0,
        "discount_pct": 10,
        "total_amount": 9.0,
        "payment_method": "Cash",
        "loyalty_points": 1,
        "load_ts": timestamp_at_minute(loaded),
        "source_file": "pos/a.csv",
    } | fields


def sensor_event(
    event_id: str | None = "E1", readings: dict | None = None, **fields
) -> dict:
    values = {"temp_c": 4.0} if readings is None else readings
    return {
        "event_id": event_id,
        "event_type": "cold_case",
        "store_id": "S1",
        "store_name": "Harbour",
        "device_id": "D1",
        "timestamp": "2025-03-03T10:00:00",
        "metadata": {"firmware": "1.2", "battery_pct": 80, "store_floor": 1},
        "readings": [
            {"sensor": name, "value": values[name], "unit": "u"} for name in values
        ],
    } | fields


def event(
    event_id: str | None = "E1",
    loaded: float = 0,
    readings: dict | None = None,
    **fields
) -> dict:
    return {
        "event_id": event_id,
        "event_type": "cold_case",
        "store_id": "S1",
        "store_name": "Harbour",
        "events_ts": timestamp_at_minute(600),
        "device_id": "D1",
        "raw_payload": json.dumps(sensor_event(event_id, readings)),
        "source_file": "iot/a.json",
        "loaded_at": timestamp_at_minute(loaded),
    } | fields


def order(order_id: str | None = "O1", loaded: float = 0, **fields) -> dict:
    return {
        "order_id": order_id,
        "order_date": timestamp_at_minute(0),
        "store_id": "S1",
        "store_city": "Port",
        "supplier_id": "V1",
        "supplier_name": "Leaf & Co",
        "supplier_city": "Hill",
        "product_sku": "P1",
        "category": "Food",
        "quantity_ordered": 10,
        "quantity_received": 10,
        "unit_cost": 2.0,
        "total_cost": 20.0,
        "order_status": "pending",
        "expected_delivery": day(5),
        "actual_delivery": None,
        "warehouse_id": "W1",
        "lead_time_days": 5,
        "is_late": False,
        "source_file": "parquet/a.parquet",
        "load_time": timestamp_at_minute(loaded),
        "row_no": 1,
    } | fields


def exported_order(order_id: str | None = "O1", **fields) -> dict:
    """Build an order row using the exporter's data types."""
    base_order = order(order_id)
    return {
        **{name: base_order[name] for name in ORDER_FIELDS.names},
        "order_date": "2025-03-03 00:00:00",
        "expected_delivery": "2025-03-08",
        "quantity_received": 10.0,
        "unit_cost": Decimal("2.00"),
        **fields,
    }


def change_record(change_id: int, change_type: str, row: dict) -> dict:
    """Build a CDC record: `insert`, `delete`, or an update's before (`old`) or after (`new`) image."""
    action = "INSERT" if change_type in ("insert", "new") else "DELETE"
    is_update = change_type in ("old", "new")
    return {
        "change_id": change_id,
        "change_action": action,
        "is_update": is_update,
    } | row


def change_schema(feed: Feed) -> StructType:
    return StructType([*CHANGE_COLUMNS, *feed.bronze])


def csv_line(transaction_id: str | None = "T1", **fields) -> str:
    row = sale(transaction_id, **fields)
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in POS_FIELDS.names
    )


def build_csv_text(*lines: str, newline: str = "\n") -> str:
    return newline.join([HEADER, *lines, ""])


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame via Arrow so that no Python workers are needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_parquet(path: Path, schema: StructType, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_text(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def _to_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
