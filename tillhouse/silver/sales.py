"""Silver sales: cleaned POS line items, keeping the first delivery of each transaction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import clamp_non_negative
from tillhouse.functions.parsing import combine_date_and_time
from tillhouse.operators.batches import filter_first_batch
from tillhouse.operators.merge import Delete, Update, merge
from tillhouse.silver.changes import is_new_image, is_plain_delete, is_plain_insert

# Short codes for card payment methods, keyed by uppercase name.
PAYMENT_CODES = {"CREDIT CARD": "CC", "DEBIT CARD": "DC"}

_NON_NEGATIVE_COLUMNS = ("quantity", "unit_price", "discount_pct")


def clean_sales(bronze: DataFrame) -> DataFrame:
    """Standardise Bronze sales and add `transactions_ts` and `line_total`.

    The line total is computed from the raw values, so a return keeps its negative total even though
    its quantity is clamped to 0.
    """
    gross = F.col("quantity") * F.col("unit_price")
    sold_at = combine_date_and_time(
        F.col("transaction_date"), F.col("transaction_time")
    )
    return bronze.withColumns(
        {
            **{name: clamp_non_negative(F.col(name)) for name in _NON_NEGATIVE_COLUMNS},
            "category": F.upper("category"),
            "payment_method": _payment_code(F.col("payment_method")),
            "transactions_ts": sold_at,
            "line_total": gross - gross * F.col("discount_pct") / 100,
        }
    )


def _payment_code(method: Column) -> Column:
    codes = (
        F.when(F.upper(method) == name, code) for name, code in PAYMENT_CODES.items()
    )
    return F.coalesce(*codes, method)


def drop_redelivered_sales(sales: DataFrame) -> DataFrame:
    """Keep only the rows from the first batch in which each transaction appears."""
    return filter_first_batch(sales, "transaction_id")


def get_latest_deliveries(bronze: DataFrame) -> DataFrame:
    """Deduplicate to the latest row per transaction ID, with the row count in `copies`.
    Stricter than `drop_redelivered_sales`. The remaining columns break ties deterministically.
    """
    order_cols = ["load_ts", "source_file"]
    other_cols = [
        name for name in bronze.columns if name not in ("transaction_id", *order_cols)
    ]
    return (
        bronze.filter(F.isnotnull("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            F.max(F.struct(*order_cols, *other_cols)).alias("latest"),
            F.count("*").alias("copies"),
        )
        .select("transaction_id", "latest.*", "copies")
        .select(*bronze.columns, "copies")
    )


def apply_sale_changes(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge cleaned changes, applying the latest update or delete to each matched transaction."""
    return merge(
        sales,
        changes,
        keys=["transaction_id"],
        matched=[
            Update(sales.columns, when=is_new_image()),
            Delete(when=is_plain_delete()),
        ],
        insert_when=is_plain_insert(),
        latest_by=["change_id"],
    )
