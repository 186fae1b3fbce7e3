"""SQL MERGE semantics for DataFrames, since Spark does not support MERGE on Parquet tables.

Keys need not be unique on either side, and a null key never matches.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.operators.joins import join_per_key


@dataclass(frozen=True, eq=False)
class Update:
    """WHEN MATCHED [AND `when`] THEN UPDATE SET these columns to the source's values."""

    columns: Sequence[str]
    when: Column | None = None


@dataclass(frozen=True, eq=False)
class Delete:
    """WHEN MATCHED [AND `when`] THEN DELETE."""

    when: Column | None = None


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    matched: Sequence[Update | Delete] = (),
    insert_when: Column | None = None,
    latest_by: Sequence[str] = (),
) -> DataFrame:
    """Return the target with the `matched` clauses applied and unmatched source rows inserted.

    All conditions refer to source columns, and rows are matched against the pre-merge target.
    Two source rows with the same new key are therefore both inserted.
    """
    candidates_df = source if insert_when is None else source.filter(insert_when)
    inserts_df = find_unmatched(candidates_df, target, keys).select(target.columns)
    updated_df = (
        apply_matched(target, source, keys, matched, latest_by) if matched else target
    )
    return updated_df.unionByName(inserts_df)


def find_unmatched(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is null or absent from the target."""
    target_keys_df = target.select(*keys).filter(all_not_null(*keys)).distinct()
    return join_per_key(source, target_keys_df, keys, "left_anti")


def apply_matched(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    clauses: Sequence[Update | Delete],
    latest_by: Sequence[str] = (),
) -> DataFrame:
    """Update or delete the target rows that match a source row.

    Each source row triggers the first clause whose condition it meets, if any. If several such rows
    match one target row, the latest by `latest_by` is applied; without `latest_by`, the job fails.
    """
    indexed = list(enumerate(clauses))
    updates = [
        (index, clause) for index, clause in indexed if isinstance(clause, Update)
    ]
    delete_indices = [index for index, clause in indexed if isinstance(clause, Delete)]
    updates_by_column = {
        column: indices
        for column in target.columns
        if (indices := [index for index, clause in updates if column in clause.columns])
    }

    first_clause = F.coalesce(
        *(_clause_number_if_met(index, clause) for index, clause in indexed)
    )
    changes_df = source.withColumn("_clause", first_clause).filter(
        all_not_null("_clause", *keys)
    )
    actions_df = changes_df.groupBy(*keys).agg(
        _pick_latest_row(F.struct("_clause", *updates_by_column), latest_by).alias(
            "_decision"
        ),
        F.count("*").alias("_firing_rows"),
    )

    clause_no = F.col("_decision._clause")
    if not latest_by:
        ambiguity_error = F.raise_error(
            "several source rows match one target row; pass latest_by"
        )
        # Referencing a target column keeps Spark from running the check on unmatched source rows.
        is_ambiguous = (F.col("_firing_rows") > 1) & all_not_null(*keys)
        clause_no = F.when(is_ambiguous, ambiguity_error).otherwise(clause_no)
    new_values = {
        column: F.when(clause_no.isin(indices), F.col("_decision")[column]).otherwise(
            F.col(column)
        )
        for column, indices in updates_by_column.items()
    }
    return (
        join_per_key(target, actions_df, keys)
        .filter(clause_no.isNull() | ~clause_no.isin(delete_indices))
        .withColumns(new_values)
        .select(target.columns)
    )


def _clause_number_if_met(index: int, clause: Update | Delete) -> Column:
    return F.lit(index) if clause.when is None else F.when(clause.when, index)


def _pick_latest_row(row: Column, latest_by: Sequence[str]) -> Column:
    return F.max_by(row, F.struct(*latest_by)) if latest_by else F.first(row)
