"""The storage layout of a warehouse's tables."""

from datetime import datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.schemas import ERP, FEEDS, Feed
from tillhouse.silver.events import combine_deliveries
from tillhouse.silver.orders import revise_orders
from tillhouse.sources.appended import AppendTable
from tillhouse.sources.extracts import bronze_path
from tillhouse.sources.folders import Folder
from tillhouse.sources.table import Table

# The Bronze table that stores the schemaless sensor documents.
DOCUMENTS_TABLE = "iot_documents"

BRONZE_SCHEMAS = {feed.name: feed.bronze for feed in FEEDS} | {
    DOCUMENTS_TABLE: schemas.BRONZE_DOCUMENTS
}

# How long replaced rows are retained for active readers, and for marts that have yet to catch up.
RETENTION = timedelta(days=10)

_AREAS = ("bronze", "quarantine", "load_history", "silver", "gold", "reports")


class Warehouse:
    """A directory with the `bronze`, `silver` and `gold` layers and the operational tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path

    def exists(self) -> bool:
        return self.folder.has("bronze")

    def adopt(self, extract_dir: str, *feeds: Feed) -> None:
        """Initialize the feeds' Bronze tables from existing extracts, without copying the data."""
        for feed in feeds:
            self.bronze(feed.name).create(extract=bronze_path(extract_dir, feed))

    def create_views(self) -> list[str]:
        """Register each table's current snapshot as a temp view, such as `gold_daily_sales`."""
        views = []
        for name, table in self._stored_tables().items():
            snapshot = table.snapshot()
            if snapshot.version or table.schema:
                snapshot.read().createOrReplaceTempView(name)
                views.append(name)
        return views

    def unused_folders(self, retention: timedelta = RETENTION) -> list[str]:
        """Return the directories unreferenced for at least `retention`, which can be deleted.

        A mart not refreshed within that period needs a full rebuild after they are deleted.
        """
        cutoff = datetime.now().astimezone() - retention
        return [
            path
            for table in self._rewritten_tables()
            for path in table.unused_folders(cutoff)
        ]

    def compact(self) -> None:
        """Compact the small files written by micro-batches. Suspend the streams first."""
        for table in self._rewritten_tables():
            table.compact()

    def bronze(self, name: str) -> AppendTable:
        return self.append_table("bronze", name, BRONZE_SCHEMAS[name])

    def quarantine(self, name: str) -> AppendTable:
        return self.append_table("quarantine", name, schemas.QUARANTINE)

    def load_history(self, name: str) -> Table:
        return self.table("load_history", name, schemas.LOAD_HISTORY)

    def silver(self, feed: Feed) -> Table:
        path = f"{self.path}/silver/{feed.name}"
        revise = revise_orders if feed == ERP else None
        return Table(self.spark, path, feed.silver, feed.business_time, revise=revise)

    def distinct_events(self) -> Table:
        path = f"{self.path}/silver/distinct_events"
        schema = schemas.DISTINCT_EVENTS
        return Table(
            self.spark, path, schema, "first_loaded", revise=combine_deliveries
        )

    def append_table(self, area: str, name: str, schema: StructType) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/{area}/{name}", schema)

    def table(
        self,
        area: str,
        name: str,
        schema: StructType | None = None,
        partition_column: str | None = None,
        period_days: int = 1,
    ) -> Table:
        return Table(
            self.spark,
            f"{self.path}/{area}/{name}",
            schema,
            partition_column,
            period_days,
        )

    def _stored_tables(self) -> dict[str, Table | AppendTable]:
        declared_tables = {
            table.path: table
            for table in (
                *(
                    factory(name)
                    for factory in (self.bronze, self.quarantine)
                    for name in BRONZE_SCHEMAS
                ),
                *map(self.silver, FEEDS),
                self.distinct_events(),
            )
        }
        path_parts = (
            path.split("/") for area in _AREAS for path in self.folder.glob(f"{area}/*")
        )
        discovered_tables = {
            f"{area}_{name}": self.table(area, name) for area, name in path_parts
        }
        return {
            name: declared_tables.get(table.path, table)
            for name, table in discovered_tables.items()
        }

    def _rewritten_tables(self) -> list[Table]:
        return [
            table
            for table in self._stored_tables().values()
            if isinstance(table, Table)
        ]
