"""Slowly changing dimensions (SCD Type 2), derived from denormalised fact rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.periods import day_of


def build_attribute_history(
    facts: DataFrame, key: str, date_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per key and period of unchanged attributes, at least one per non-null key.

    Each attribute takes its daily mode, so an outlier row does not start a new version and windows
    hold one row per day. Nulls are forward-filled, then back-filled, so an attribute is null only
    if it is null in all of the key's facts. `valid_to` is the first day of the next version, or null
    for the current one. A key with no dated facts has one version with a null `valid_from`.
    """
    date_window = Window.partitionBy(key).orderBy(F.asc_nulls_last("valid_from"))
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def get_mode(name: str) -> Column:
        return F.min(F.when(F.isnotnull(name), F.struct(-F.col("count"), name)))[
            name
        ].alias(name)

    def fill_nulls(name: str) -> Column:
        latest = F.last(name, True).over(date_window)
        earliest = F.first(name, True).over(unbounded_window)
        return F.coalesce(latest, earliest).alias(name)

    day_keys = [key, "valid_from"]
    daily_attributes = (
        facts.filter(F.isnotnull(key))
        .withColumn("valid_from", day_of(date_col))
        .groupingSets(
            [[*day_keys, name] for name in attributes], *day_keys, *attributes
        )
        .count()
        .groupBy(day_keys)
        .agg(*map(get_mode, attributes))
        .select(*day_keys, F.struct(*map(fill_nulls, attributes)).alias("described"))
    )
    has_changed = F.isnotnull("valid_from") & (F.col("described") != F.col("before"))
    return (
        daily_attributes.withColumn("before", F.lag("described").over(date_window))
        .filter(F.isnull("before") | has_changed)
        .select(
            key,
            F.row_number().over(date_window).alias("version_no"),
            "described.*",
            "valid_from",
            F.lead("valid_from").over(date_window).alias("valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )
