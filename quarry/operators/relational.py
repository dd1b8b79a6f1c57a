"""Ranking, top-k, deduplication and group-winner operators.

All of them are written so Spark can pre-aggregate before shuffling:

* ``numbered_top_k`` plans as ``TakeOrderedAndProject`` (each task keeps k rows)
  and numbers only the k survivors.
* ``rank_at_most`` keeps the rank filter next to a per-group window, which
  Spark plans as a ``WindowGroupLimit``; ``top_n_with_ties`` ranks globally
  from a distributed top-n cut, so ties never gather in one task.
* ``rows_at_group_max`` and ``first_per_key`` use partial aggregation
  (max / min_by), so one hot key never gathers all its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def numbered_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First k rows by a total order, with their position 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_at_most(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank",
                 partition_by: Sequence[str] = ()) -> DataFrame:
    """Rows with ``rank() <= n`` per partition (Spark limits each group before sorting it).

    For a global ranking use ``top_n_with_ties``, which never gathers the tied
    rows in one task.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(window)).where(F.col(rank_col) <= n)


def top_n_with_ties(df: DataFrame, col: str, n: int, descending: bool = True,
                    rank_col: str = "rank") -> DataFrame:
    """All rows with ``rank() <= n`` by ``col`` (gaps after ties), without a global window.

    rank = 1 + rows with a strictly better value, so rank <= n exactly when the
    value is at least as good as the n-th row's.  A distributed top-n finds that
    cut, a filter keeps the rows, and ranks come from a running count over the
    kept distinct values, of which there are at most n (a bounded broadcast).
    NULL values rank after all others, as in a descending or ascending window
    with NULLs last.
    """
    value = F.col(col)
    direction = value.desc() if descending else value.asc()
    present = df.where(value.isNotNull())
    head = present.select(col).orderBy(direction).limit(n)
    cut = (head.agg(F.min(col)) if descending else head.agg(F.max(col))).scalar()
    better_or_equal = (value >= cut) if descending else (value <= cut)
    kept = present.where(better_or_equal)
    per_value = kept.groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(direction).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(col, (F.coalesce(F.sum("__n").over(before), F.lit(0)) + 1)
                             .cast("int").alias(rank_col))
    ranked = kept.join(F.broadcast(ranks), col)
    non_null = present.agg(F.count(F.lit(1))).scalar()
    nulls = (df.where(value.isNull() & (non_null < n))
             .withColumn(rank_col, (non_null + 1).cast("int")))
    return ranked.unionByName(nulls.select(*ranked.columns))


def rows_at_group_max(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """All rows tied at their group's maximum of ``col`` (aggregate, then join back)."""
    maxima = df.groupBy(*by).agg(F.max(col).alias("__max"))
    joined = df.join(maxima, list(by))
    return joined.where(F.col(col) == F.col("__max")).drop("__max")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the least ``order`` tuple (partial aggregation)."""
    others = [c for c in df.columns if c not in keys]
    sort_key = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)])
    best = df.groupBy(*keys).agg(F.min_by(F.struct(*others), sort_key).alias("__row"))
    return best.select(*keys, *[F.col("__row")[c].alias(c) for c in others]).select(*df.columns)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple."""
    others = [c for c in df.columns if c not in keys]
    sort_key = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)])
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*others), sort_key).alias("__row"))
    return best.select(*keys, *[F.col("__row")[c].alias(c) for c in others]).select(*df.columns)
