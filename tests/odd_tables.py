"""Generate a full set of input tables with synthetic edge-case and deliberately malformed rows.

Values come from small pools, so duplicate keys and ties are common. Every column is often null.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from operator import itemgetter
from pathlib import Path

from pyspark.sql.types import StructType

from tests.builders import (
    HEADER,
    change_schema,
    csv_line,
    day,
    exported_order,
    timestamp_at_minute,
    order,
    sale,
    write_parquet,
)
from tillhouse import schemas
from tillhouse.schemas import ERP, FEEDS, IOT, POS, Feed

SCHEMAS = {
    "quarantine_repairs": schemas.REPAIRS,
    "pos_files": schemas.PACKED_TEXT_FILE,
    "iot_files": schemas.PACKED_TEXT_FILE,
    "erp_exports": schemas.PACKED_ORDER,
    "landing_listing": schemas.LANDING_LISTING,
    **{f"{feed.name}_raw": feed.bronze for feed in FEEDS},
    "pos_changes": change_schema(POS),
    "iot_changes": change_schema(IOT),
    "erp_changes": StructType(
        [field for field in change_schema(ERP) if field.name != "row_no"]
    ),
}

_STORES = ["S1", "S1", "s1", " S1 ", "S2", ""]
_CATEGORIES = ["Food", "FOOD", " food", "Café", "Toys", ""]
_PRODUCTS = ["P1", "P1", "p1", "P2", "P3", "P4", "P5", "Ｐ", "\U0001f375"]
_DAYS = [day(offset) for offset in (-70, -3, -2, 0, 0, 0, 1, 4, 6, 7, 30)]

# Minute offsets on both sides of batch boundaries, in the DST gap, and weeks apart.
_MINUTES = [
    0,
    1.99,
    2,
    3,
    6 * 1440 + 150,
    20 * 1440,
    30 * 1440,
    33 * 1440,
    40 * 1440 + 1,
]

_NUMBERS = [
    4.5,
    3,
    9.5,
    12,
    -2.5,
    "7.5",
    "1e1",
    "ERR",
    "",
    "NaN",
    True,
    [1],
    3_000_000_000,
]
_INVALID_DOCUMENTS = [
    "",
    "{",
    '{"readings": [{}]} x',
    "[]",
    "null",
    "7",
    '[{"readings": [{}]}]',
]
_POS_FIELD_VALUES = {
    "customer_id": ["NULL", "null", "N/A", "n/a", " C1 "],
    "product_name": ['"Tea, green"', '"6"" pot"', "Tea,green", '""'],
    "transaction_date": ["2025-02-30", "2025-3-3", "03/03/2025", " 2025-03-04 "],
    "transaction_time": ["24:00:00", "9:00:00", "N/A"],
    "quantity": ["+3", "2.0", "2147483648", "-2147483648", "x"],
    "unit_price": ["NaN", "1e999", "1.5f", ".5", "-1e2"],
}
_EXPORT_VALUES = {
    "order_id": ["O" * 20, "O" * 21, "é" * 20],
    "order_date": ["2025-03-03", "2025-03-03T10:00:00", "2025-02-30 00:00:00"],
    "actual_delivery": ["2025-03-09", "soon", ""],
    "quantity_ordered": [2**31 - 1, 2**31],
    "quantity_received": [2.5, -2.5, 0.0, 3e9, float("nan")],
    "unit_cost": [Decimal("0.10"), None],
}
_EXTREMES = {
    int: [2**31 - 1, -(2**31)],
    float: [math.nan, math.inf, -math.inf, -0.0],
    date: [date(1, 2, 1), date(1582, 10, 10), date(1970, 1, 1), date.max],
    datetime: [datetime(1, 2, 1), datetime(1969, 12, 31, 23, 59, 59, 5), datetime.max],
}


class EdgeCaseRowGenerator:
    """Generates edge-case rows for every input table, deterministically for a given seed."""

    def __init__(self, seed: int, extreme_share: float = 0):
        self.random = random.Random(seed)
        self.extreme_share = extreme_share

    def bronze(self, feed: Feed, count: int) -> list[dict]:
        generate_row = {POS: self._sale, IOT: self._event, ERP: self._order}[feed]
        rows = [generate_row() for _ in range(count)]
        rows += self.random.sample(rows, count // 10)
        return [row | {"row_no": row_no} for row_no, row in enumerate(rows, 1)]

    def changes(self, feed: Feed, count: int) -> list[dict]:
        return [
            row
            | {
                "change_id": change_id,
                "change_action": self.random.choice(
                    ["INSERT", "INSERT", "DELETE", "insert"]
                ),
                "is_update": self.random.random() < 0.5,
                "row_no": None,
            }
            for change_id, row in enumerate(self.bronze(feed, count))
        ]

    def tables(self) -> dict[str, list[dict]]:
        exports = [self._export() | {"row_no": row_no} for row_no in range(150)]
        listed_files = [
            f"{folder}/{file_no}"
            for folder in ("pos", "iot", "tmp")
            for file_no in range(5)
        ]
        return {
            "pos_files": self._files(
                "pos", ["", HEADER, *(self._csv() for _ in range(10))]
            ),
            "iot_files": self._files(
                "iot", [*_INVALID_DOCUMENTS, *(self._json() for _ in range(10))]
            ),
            "erp_exports": exports,
            "landing_listing": [
                {"source_file": name, "size_bytes": 1, "modified_at": self._load_time()}
                for name in listed_files
            ],
            **{f"{feed.name}_raw": self.bronze(feed, 500) for feed in FEEDS},
            **{f"{feed.name}_changes": self.changes(feed, 250) for feed in FEEDS},
            "quarantine_repairs": [
                self._repair(repair_id, exports) for repair_id in range(400)
            ],
        }

    def _pick(self, values):
        return None if self.random.random() < 0.08 else self.random.choice(values)

    def _picks(self, **pools) -> dict:
        return {name: self._pick(values) for name, values in pools.items()}

    def _fields(self, **pools) -> dict:
        """Sample each pool, occasionally substituting an extreme value of the same type."""
        fields = self._picks(**pools)
        for name, value in fields.items():
            if self.extreme_share and self.random.random() < self.extreme_share:
                fields[name] = self.random.choice(_EXTREMES.get(type(value), [value]))
        return fields

    def _id(self, prefix: str) -> str | None:
        """Return a random ID, skewed toward one hot key and its case and whitespace variants."""
        return self._pick(
            [f"{prefix}{self.random.randrange(300)}"] * 9 + ["X", "X", "x", "X ", ""]
        )

    def _load_time(self):
        return timestamp_at_minute(self.random.choice(_MINUTES))

    def _provenance(self, feed: Feed) -> dict:
        name = f"{feed.name}/{self.random.randrange(2, 8)}"
        return {feed.load_time: self._load_time(), "source_file": name}

    def _sale(self) -> dict:
        fields = self._fields(
            store_id=_STORES,
            store_name=["Harbour", "Hafen Süd"],
            store_city=["Port"],
            store_region=["North", "South"],
            customer_id=["C1", "C1", "C1", "c1", "C2", "C3", "C4", "C5"],
            transaction_date=_DAYS,
            transaction_time=[
                "02:30:00",
                "23:59:59",
                "24:00:00",
                "1:02:03",
                "10:00:00\n",
                "",
            ],
            product_sku=_PRODUCTS,
            product_name=["Tea", "Thé"],
            category=_CATEGORIES,
            quantity=[1, 1, 2, 3, 7, 0, -1, 2**31 - 1],
            unit_price=[0.25, 2.5, 0.0, -4.0],
            discount_pct=[0, 25, 50, 100, 150, -25],
            total_amount=[2.5, 10.0, 0.125, -0.125, -10.0, 0.0],
            payment_method=[
                "Credit Card",
                "DEBIT card",
                " credit card",
                "Cash",
                "CASH",
            ],
            loyalty_points=[0, 5, -5],
        )
        return sale(self._id("T"), **fields, **self._provenance(POS))

    def _document(self) -> dict:
        sensors = ["temp_c", "temp_c", "TEMP_C", "footfall", "power_kw", "co2", 5]
        readings = [
            self._picks(sensor=sensors, value=_NUMBERS, unit=["°C"])
            for _ in range(self.random.randrange(5))
        ]
        metadata = self._picks(
            firmware=["1.2", 3], battery_pct=_NUMBERS, store_floor=[0, "2"]
        )
        fields = self._picks(
            store_id=_STORES,
            store_name=["Harbour"],
            device_id=["D1", 7],
            timestamp=[
                "2025-03-09T02:30:00",
                "2025-03-04 23:00:00.5+02:00",
                "2025-03-04",
                "unset",
            ],
            metadata=[metadata] * 6 + [{}, [metadata], "none"],
            readings=[readings] * 8
            + [[*readings, 1, None, []], {"sensor": "temp_c"}, "[]"],
            Readings=[[{"extra": {"deep": [[False]]}}]],
        )
        return {"event_id": self._id("E")} | dict(
            self.random.sample(list(fields.items()), 6)
        )

    def _event(self) -> dict:
        document = self._document()
        is_malformed = self.random.random() < 0.1
        fields = self._fields(
            event_type=["cold_case"],
            store_id=_STORES,
            store_name=["Harbour"],
            events_ts=[
                timestamp_at_minute(6 * 1440)
                + timedelta(seconds=self.random.randrange(70) ** 3 / 2)
            ],
            device_id=["D1", "D1", "d1", "D2"],
        )
        payload = (
            self.random.choice(_INVALID_DOCUMENTS)
            if is_malformed
            else json.dumps(document)
        )
        base_fields = {"event_id": document["event_id"], "raw_payload": payload}
        return base_fields | fields | self._provenance(IOT)

    def _order(self) -> dict:
        fields = self._fields(
            order_date=[
                timestamp_at_minute(offset * 1440 + 90) for offset in (-5, 0, 0, 3)
            ],
            store_id=_STORES,
            supplier_id=["V1", "V2", "v1"],
            product_sku=_PRODUCTS,
            category=_CATEGORIES,
            quantity_ordered=[10, 4, 0, -4],
            quantity_received=[0, 4, 16, -4],
            unit_cost=[0.5, 2.0, 0.0, -1.0],
            total_cost=[20.0, 5.0, 0.0],
            order_status=[
                "pending",
                "Pending",
                " SHIPPED ",
                "delayed",
                "delivered",
                "lost",
            ],
            expected_delivery=_DAYS,
            actual_delivery=[*_DAYS, None, None],
            warehouse_id=["W1", "W2"],
            is_late=[True, False],
        )
        return order(self._id("O"), **fields, **self._provenance(ERP))

    def _spoiled(self, pools: dict[str, list]) -> dict:
        """Return an edge-case override for one random field, with 50% probability."""
        name = self.random.choice(list(pools))
        return (
            {name: self.random.choice(pools[name])}
            if self.random.random() < 0.5
            else {}
        )

    def _export(self) -> dict:
        file_no = self.random.randrange(len(_MINUTES))
        fields = self._picks(
            store_id=_STORES, category=_CATEGORIES, quantity_received=[0.0, 4.0]
        )
        provenance = {
            "source_file": f"erp/{file_no}",
            "landed_at": timestamp_at_minute(_MINUTES[file_no]),
        }
        return exported_order(self._id("O"), **fields, **provenance) | self._spoiled(
            _EXPORT_VALUES
        )

    def _csv(self) -> str:
        valid_time = {"transaction_time": "10:00:00"}
        sales = [
            self._sale() | valid_time | self._spoiled(_POS_FIELD_VALUES)
            for _ in range(25)
        ]
        lines = [csv_line(**fields) for fields in sales]
        lines += ["", "   ", HEADER, lines[0], lines[1][:20], "," * 18]
        self.random.shuffle(lines)
        return self.random.choice(["\n", "\r\n", "\r"]).join(["\ufeffid,shop", *lines])

    def _json(self) -> str:
        documents = [self._document() for _ in range(20)]
        text = json.dumps(
            documents, indent=self.random.choice([None, 2]), ensure_ascii=False
        )
        return self.random.choice(
            [text] * 4 + [text[:-9], text * 2, json.dumps(documents[0])]
        )

    def _repair(self, repair_id: int, exports: list[dict]) -> dict:
        """Generate a valid, invalid or null repair for a record that may not be quarantined."""
        choose = self.random.choice
        feed = self.random.choice(["pos"] * 9 + ["erp"] * 6 + ["iot"])
        line = csv_line(**self._spoiled(_POS_FIELD_VALUES))
        texts = {
            "pos": [line] * 6 + [" ", f"{line}\n", line[:30]],
            "iot": ["[]", "", self._json()],
        }
        record_key = f"{feed}/{self.random.randrange(12)}", self.random.randrange(
            32
        ) * (feed == "pos")
        if feed == "erp":
            record_key = itemgetter("source_file", "row_no")(choose(exports))
        return dict(zip(("source_file", "record_no"), record_key, strict=True)) | {
            "repair_id": repair_id,
            "feed": feed,
            "repaired_at": self._load_time(),
            "record_text": self._pick(texts.get(feed, [None])),
            "order_record": self._pick([self._export()]) if feed == "erp" else None,
        }

    def _files(self, folder: str, texts: list[str]) -> list[dict]:
        return [
            {
                "source_file": f"{folder}/{file_no}",
                "landed_at": self._load_time(),
                "file_text": text,
            }
            for file_no, text in enumerate(texts)
        ]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write each input table as two Parquet files. Tables missing from `tables` are empty."""
    for name, schema in SCHEMAS.items():
        for part in range(2):
            path = output_dir / f"{name}.parquet" / f"{part}.parquet"
            write_parquet(path, schema, tables.get(name, [])[part::2])
    return output_dir
