"""Column-level table operators: ids, defaults, conditional updates, group filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ensure_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a unique (not consecutive) 64-bit id when the column is absent."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.monotonically_increasing_id())


def apply_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Supply omitted columns with literal defaults; an explicit NULL in a present column stays NULL."""
    missing = {name: F.lit(value) for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column | object],
                 stamp_col: str | None = "last_update", now: Column | None = None) -> DataFrame:
    """Conditional update: matching rows take the new values and a fresh ``stamp_col``."""
    changes = {name: F.when(cond, value if isinstance(value, Column) else F.lit(value)).otherwise(F.col(name))
               for name, value in assignments.items()}
    if stamp_col is not None and stamp_col in df.columns:
        stamp = now if now is not None else F.current_timestamp()
        changes[stamp_col] = F.when(cond, stamp.cast(df.schema[stamp_col].dataType)).otherwise(F.col(stamp_col))
    return df.withColumns(changes)


def filter_groups(df: DataFrame, by: Sequence[str], cond: Column) -> DataFrame:
    """All rows of the groups whose aggregate condition holds (aggregate, filter, semi join).

    ``cond`` is an aggregate expression such as ``F.avg("age") <= 40``.
    """
    passing = df.groupBy(*by).agg(cond.alias("__pass")).where("__pass").select(*by)
    return df.join(passing, list(by), "left_semi")


def first_seen(df: DataFrame, by: Sequence[str], col: str, name: str = "first_seen") -> DataFrame:
    """Every row with its group's minimum of ``col`` (aggregate and join back, not a window)."""
    firsts = df.groupBy(*by).agg(F.min(col).alias(name))
    return df.join(firsts, list(by), "left")


def lookup_unique(df: DataFrame, dim: DataFrame, on: Sequence[str], value: str,
                  alias: str | None = None) -> DataFrame:
    """Scalar-subquery lookup: NULL on no match, an error when a key has several rows."""
    counts = dim.groupBy(*on).agg(F.count(F.lit(1)).alias("__n"), F.first(value).alias("__v"))
    checked = counts.select(*on, F.when(F.col("__n") == 1, F.col("__v")).otherwise(
        F.raise_error(F.concat(F.lit("lookup key is not unique: "),
                               F.to_json(F.struct(*[F.col(c) for c in on]))))).alias(alias or value))
    return df.join(checked, list(on), "left")


def value_counts(df: DataFrame, col: str, domain: Sequence[object] | None = None) -> DataFrame:
    """Frequencies of non-NULL values, descending; with a domain, absent values count 0."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    if domain is not None:
        spark = df.sparkSession
        values = spark.createDataFrame([(v,) for v in domain], df.select(col).schema)
        counts = values.join(counts, col, "left").select(col, F.coalesce("count", F.lit(0)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col(col).asc())


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by name, padding missing columns with NULL, then drop duplicate rows."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out.distinct()


def copies_that_differ(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows that stand in ``a`` and ``b`` a different number of times: the row, ``copies_a`` and ``copies_b``.

    One grouping counts both tables; equal rows are added up before the shuffle.  NULLs equal each other.
    """
    counted = a.withColumn("__a", F.lit(1)).unionByName(b.withColumn("__a", F.lit(0))).groupBy(*a.columns).agg(
        F.sum("__a").alias("copies_a"), F.sum(1 - F.col("__a")).alias("copies_b"))
    return counted.where(F.col("copies_a") != F.col("copies_b"))


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    """True when both tables hold the same rows with the same multiplicities."""
    return copies_that_differ(a, b).isEmpty()
