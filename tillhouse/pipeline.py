"""End-to-end pipeline from landing files to marts, run once or continuously on a schedule."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.marts.current_margin import CURRENT_MARGIN
from tillhouse.marts.customer_sketches import CUSTOMER_SKETCHES
from tillhouse.marts.daily_sales import DAILY_SALES
from tillhouse.marts.footfall_conversion import FOOTFALL_CONVERSION
from tillhouse.marts.gross_margin import GROSS_MARGIN
from tillhouse.marts.mart import Mart
from tillhouse.marts.open_orders import OPEN_ORDERS
from tillhouse.marts.sensor_pivot import SENSOR_PIVOT
from tillhouse.marts.sensor_windows import SENSOR_WINDOWS
from tillhouse.runtime import run_concurrently
from tillhouse.schemas import Feed
from tillhouse.sources.appended import AppendTable
from tillhouse.sources.table import Table
from tillhouse.streaming.loads import ALL_LOADS, LoadSpec, Loader
from tillhouse.streaming.merges import run_merges, start_merges
from tillhouse.streaming.runner import EVERY_TWO_MINUTES, Schedule, start_all
from tillhouse.warehouse import Warehouse

MAIN_MARTS = (DAILY_SALES, GROSS_MARGIN, SENSOR_PIVOT)

# Marts whose refresh reads only the days that changed, so it can run after every micro-batch.
LIVE_MARTS = (
    DAILY_SALES,
    SENSOR_PIVOT,
    CURRENT_MARGIN,
    SENSOR_WINDOWS,
    FOOTFALL_CONVERSION,
    OPEN_ORDERS,
    CUSTOMER_SKETCHES,
)


@dataclass(frozen=True)
class Pipeline:
    """A set of Bronze loads, the Silver merges for their feeds, and the downstream marts.

    Every stage commits its progress with its data, so a batch or streaming run can be stopped at
    any point and resumed in either mode. Only one pipeline may run against a warehouse at a time.
    """

    loader: Loader
    marts: Sequence[Mart] = MAIN_MARTS
    loads: Sequence[LoadSpec] = ALL_LOADS

    @property
    def warehouse(self) -> Warehouse:
        return self.loader.warehouse

    @property
    def feeds(self) -> list[Feed]:
        return list(dict.fromkeys(load.feed for load in self.loads))

    def run(self, in_full: bool = True) -> None:
        """Load and merge the feeds' new files concurrently, then rebuild or refresh the marts."""
        spark = self.warehouse.spark
        self._create_tables()
        run_concurrently(spark, self._run_feed, self.feeds)
        run_concurrently(
            spark, lambda mart: mart.refresh(self.warehouse, in_full), self.marts
        )

    def start(self, schedule: Schedule = EVERY_TWO_MINUTES) -> list[StreamingQuery]:
        """Start the load and merge streams, refreshing the marts after each merged micro-batch."""

        def start_queries() -> Iterator[StreamingQuery]:
            for load in self.loads:
                yield self.loader.start(load, schedule)
            yield from start_merges(self.warehouse, self.feeds, schedule, self.marts)

        self._create_tables()
        return start_all(start_queries())

    def row_counts(self) -> DataFrame:
        """Return the row count of each table, by `layer` and `table_name`."""
        count_dfs = (
            table.read().agg(
                F.lit(layer).alias("layer"),
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
            )
            for (layer, name), table in self.tables().items()
        )
        return reduce(DataFrame.union, count_dfs)

    def tables(self) -> dict[tuple[str, str], Table | AppendTable]:
        """Return the pipeline's output tables, keyed by layer and name."""
        warehouse = self.warehouse
        return {
            **{
                ("bronze", load.table): warehouse.bronze(load.table)
                for load in self.loads
            },
            **{("silver", feed.name): warehouse.silver(feed) for feed in self.feeds},
            **{("gold", mart.name): mart.table(warehouse) for mart in self.marts},
        }

    def _run_feed(self, feed: Feed) -> None:
        self.loader.run(load for load in self.loads if load.feed == feed)
        run_merges(self.warehouse, [feed])

    def _create_tables(self) -> None:
        for table in self.tables().values():
            table.create()
