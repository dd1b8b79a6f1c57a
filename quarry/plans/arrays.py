"""Vector and matrix exercises re-expressed over a table of integer arrays.

``int_arrays`` holds one row per matrix row: ``(array_id, row_idx, vals)``.  A
vector is an array with a single row.  Per-row work uses Spark's array
higher-order functions (evaluated inside the JVM, no Python); per-array work
uses grouped aggregation or a join on ``(array_id, row_idx + 1)`` instead of
windows, so a huge array never sits in one task's sort buffer.

``point_sets`` holds points ``(point_id, batch_id, side, coords)`` for the
pairwise Euclidean distance between the x and y points of each batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import global_row_number
from quarry.sources.tables import read_table

# Default probe sets for rows_overlapping.
DEFAULT_PROBES = ([2, 7], [0, 5])


def _row_counts(arrays: DataFrame) -> DataFrame:
    return arrays.groupBy("array_id").agg(F.count(F.lit(1)).alias("__rows"))


def vectors(arrays: DataFrame) -> DataFrame:
    """Arrays made of a single row."""
    ids = _row_counts(arrays).where(F.col("__rows") == 1).select("array_id")
    return arrays.join(ids, "array_id", "left_semi")


def matrices(arrays: DataFrame) -> DataFrame:
    """Arrays made of more than one row."""
    ids = _row_counts(arrays).where(F.col("__rows") > 1).select("array_id")
    return arrays.join(ids, "array_id", "left_semi")


def negate_between(arrays: DataFrame, lo: int = 3, hi: int = 8) -> DataFrame:
    """Flip the sign of elements strictly between ``lo`` and ``hi``."""
    flipped = F.transform("vals", lambda x: F.when((x > lo) & (x < hi), -x).otherwise(x))
    return vectors(arrays).select("array_id", "row_idx", flipped.alias("vals"))


def replace_max(arrays: DataFrame) -> DataFrame:
    """Every occurrence of the vector's maximum becomes 0."""
    top = F.array_max("vals")
    return vectors(arrays).select(
        "array_id",
        F.transform("vals", lambda x: F.when(x == top, F.lit(0).cast("bigint")).otherwise(x))
        .alias("vals"))


def cartesian_product(arrays: DataFrame) -> DataFrame:
    """All (i, j) element pairs of the 1st+2nd, 3rd+4th, ... vectors in array_id order."""
    numbered = global_row_number(vectors(arrays).select("array_id", "vals"),
                                 [F.col("array_id")], "k")
    pair = F.floor((F.col("k") + 1) / 2)
    left = numbered.where(F.col("k") % 2 == 1).select(
        pair.alias("pair"), F.col("array_id").alias("left_id"), F.col("vals").alias("lv"))
    right = numbered.where(F.col("k") % 2 == 0).select(pair.alias("pair"), F.col("vals").alias("rv"))
    paired = left.join(right, "pair")
    lefts = paired.select("left_id", "rv", F.posexplode("lv").alias("i", "left_value"))
    return lefts.select(
        "left_id", (F.col("i") + 1).cast("int").alias("i"), "left_value",
        F.posexplode("rv").alias("j", "right_value"),
    ).select("left_id", "i", (F.col("j") + 1).cast("int").alias("j"), "left_value", "right_value")


def rows_overlapping(arrays: DataFrame, probes: Sequence[Sequence[int]] = DEFAULT_PROBES,
                     each: bool = False) -> DataFrame:
    """Matrix rows sharing a value with any probe set (``each``: with every probe set)."""
    def hits(values: Sequence[int]) -> Column:
        probe = F.array(*[F.lit(v).cast("bigint") for v in values])
        return F.coalesce(F.arrays_overlap("vals", probe), F.lit(False))

    tests = [hits(p) for p in probes]
    cond = tests[0]
    for test in tests[1:]:
        cond = (cond & test) if each else (cond | test)
    return matrices(arrays).where(cond).select("array_id", "row_idx")


def rows_not_constant(arrays: DataFrame) -> DataFrame:
    """Rows holding at least two distinct values."""
    return arrays.where(F.size(F.array_distinct("vals")) >= 2).select("array_id", "row_idx", "vals")


def diagonal_product(arrays: DataFrame) -> DataFrame:
    """Product of non-zero main-diagonal entries per array; 1 if there are none."""
    entry = F.get(F.col("vals"), F.col("row_idx"))
    nonzero = F.when(entry != 0, entry.cast("double"))
    return (arrays.groupBy("array_id")
            .agg(F.coalesce(F.product(nonzero), F.lit(1.0)).alias("product")))


def same_multiset(arrays: DataFrame) -> DataFrame:
    """For rows r and r+1 of an array: same values with the same multiplicities."""
    cur = arrays.select("array_id", "row_idx", F.array_sort("vals").alias("a"))
    nxt = arrays.select("array_id", (F.col("row_idx") - 1).alias("row_idx"),
                        F.array_sort("vals").alias("b"))
    return cur.join(nxt, ["array_id", "row_idx"]).select(
        "array_id", F.col("row_idx").cast("int").alias("row_idx"),
        (F.col("a") == F.col("b")).alias("same"))


def max_after_zero(arrays: DataFrame) -> DataFrame:
    """Largest element whose predecessor is 0; NULL when none."""
    after = F.filter("vals", lambda x, i: (i > 0) & (F.get(F.col("vals"), i - 1) == 0))
    return arrays.select("array_id", "row_idx", F.array_max(after).alias("value"))


def _runs(vals: Column) -> Column:
    """Array of (run_no, value, length) structs for maximal runs of equal neighbours."""
    n = F.size(vals)
    starts = F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                      lambda i: (n > 0) & ((i == 1) | (F.get(vals, i - 1) != F.get(vals, i - 2))))

    def runs(found: Column) -> Column:
        return F.transform(found, lambda s, k: F.struct(
            (k + 1).cast("int").alias("run_no"),
            F.element_at(vals, s).alias("value"),
            (F.coalesce(F.get(found, k + 1), n + 1) - s).cast("int").alias("length")))

    # The one-element transform finds the starts once instead of once per run.
    return F.get(F.transform(F.array(starts), runs), 0)


def equal_runs(arrays: DataFrame) -> DataFrame:
    """One row per maximal run of equal adjacent elements."""
    return arrays.select("array_id", "row_idx", F.inline(_runs(F.col("vals"))))


def value_frequencies(arrays: DataFrame) -> DataFrame:
    """Occurrences of each distinct value per row."""
    return (arrays.select("array_id", "row_idx", F.explode("vals").alias("value"))
            .groupBy("array_id", "row_idx", "value").agg(F.count("*").cast("int").alias("frequency")))


def distinct_matrix_rows(arrays: DataFrame) -> DataFrame:
    """Distinct rows per array (element order matters) with their number of copies."""
    return arrays.groupBy("array_id", "vals").agg(F.count(F.lit(1)).alias("copies"))


def pairwise_distance(points: DataFrame, parts: int = 16) -> DataFrame:
    """Euclidean distance between every x and every y point of the same batch and dimension.

    The x points of a batch are dealt into ``parts``, each with a copy of the
    batch's y points, so that several tasks share the pairs of one large batch.
    """
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    xs = points.where(F.col("side") == "x").select(
        "batch_id", F.pmod(F.xxhash64("point_id"), F.lit(parts)).cast("int").alias("part"),
        F.col("point_id").alias("x_id"), F.col("coords").alias("xc"))
    ys = points.where(F.col("side") == "y").select(
        "batch_id", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
        F.col("point_id").alias("y_id"), F.col("coords").alias("yc"))
    # A given number of partitions stays as it is, however small the points are beside their pairs.
    pairs = (xs.repartition(tasks, "batch_id", "part").join(ys, ["batch_id", "part"])
             .where(F.size("xc") == F.size("yc")))
    squares = F.zip_with("xc", "yc", lambda a, b: (a - b) * (a - b))
    total = F.aggregate(squares, F.lit(0.0), lambda acc, v: acc + v)
    return pairs.select("x_id", "y_id", F.sqrt(F.greatest(total, F.lit(0.0))).alias("distance"))


def _arrays(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "int_arrays")


def run_negate_between(spark: SparkSession, folder: str) -> DataFrame:
    return negate_between(_arrays(spark, folder))


def run_replace_max(spark: SparkSession, folder: str) -> DataFrame:
    return replace_max(_arrays(spark, folder))


def run_cartesian_product(spark: SparkSession, folder: str) -> DataFrame:
    return cartesian_product(_arrays(spark, folder))


def run_rows_overlapping(spark: SparkSession, folder: str) -> DataFrame:
    return rows_overlapping(_arrays(spark, folder))


def run_rows_not_constant(spark: SparkSession, folder: str) -> DataFrame:
    return rows_not_constant(_arrays(spark, folder))


def run_diagonal_product(spark: SparkSession, folder: str) -> DataFrame:
    return diagonal_product(_arrays(spark, folder))


def run_same_multiset(spark: SparkSession, folder: str) -> DataFrame:
    return same_multiset(_arrays(spark, folder))


def run_max_after_zero(spark: SparkSession, folder: str) -> DataFrame:
    return max_after_zero(_arrays(spark, folder))


def run_run_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return equal_runs(_arrays(spark, folder))


def run_value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return value_frequencies(_arrays(spark, folder))


def run_distinct_matrix_rows(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_matrix_rows(_arrays(spark, folder))


def run_pairwise_distance(spark: SparkSession, folder: str) -> DataFrame:
    return pairwise_distance(read_table(spark, folder, "point_sets"))
