"""Warehouse-loading operators: surrogate keys, insert-only merges, history views.

Plain Parquet tables have no MERGE or time travel, so each operator is a pure
function from the current and incoming DataFrames to the rows to write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import global_row_number
from quarry.operators.relational import first_per_key, last_per_key
from quarry.operators.sizing import broadcast_if_bounded, broadcast_if_small

# The role that sees every row.
ADMIN_ROLE = "ACCOUNTADMIN"


def assign_keys(new_rows: DataFrame, existing: DataFrame | None, key: str,
                order: Sequence[Column]) -> DataFrame:
    """Surrogate keys continuing after the existing maximum, in ``order`` (distributed)."""
    numbered = global_row_number(new_rows, order, "__n")
    if existing is None:
        base = F.lit(0).cast("bigint")
    else:
        base = F.coalesce(existing.agg(F.max(key)).scalar(), F.lit(0)).cast("bigint")
    return numbered.withColumn(key, base + F.col("__n")).drop("__n")


def insert_if_absent(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                     order: Sequence[Column], max_broadcast_keys: int = 2_000_000) -> DataFrame:
    """Rows to insert: the first incoming row per key whose key the target lacks.

    The target's keys are filtered by the incoming keys (broadcast when their
    counted number is under the bound), so a large dimension is scanned but not
    shuffled for each small batch.
    """
    first = first_per_key(source, keys, order)
    if target is None:
        return first
    incoming = broadcast_if_bounded(first.select(*keys), source, max_broadcast_keys)
    known = target.select(*keys).join(incoming, list(keys), "left_semi").distinct()
    return first.join(known, list(keys), "left_anti")


def merge_insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every incoming row without a match on ``keys``; duplicates and NULL keys all insert."""
    cond = None
    for k in keys:
        c = source[k] == target[k]
        cond = c if cond is None else cond & c
    return source.join(target.select(*keys), cond, "left_anti")


def state_as_of(history: DataFrame, keys: Sequence[str], order: Sequence[Column],
                exists: Column) -> DataFrame:
    """Per key the latest change in ``order``; keep keys whose latest change ``exists``."""
    latest = last_per_key(history, keys, order)
    return latest.where(exists)


def rows_for_role(df: DataFrame, grants: DataFrame, role: str, col: str,
                  admin_role: str = ADMIN_ROLE, max_grants: int = 100_000) -> DataFrame:
    """The admin role sees all rows; others see rows whose ``col`` equals a granted value.

    A role without grants sees nothing; NULL values match no grant.  This is a
    data filter for reports, not a security boundary.
    """
    if role == admin_role:
        return df
    allowed = (grants.where(F.col("role_name") == role)
               .select(F.col("allowed_continent").alias("__allowed")).distinct())
    allowed = broadcast_if_small(allowed, max_grants)
    return df.join(allowed, df[col] == allowed["__allowed"], "left_semi")
