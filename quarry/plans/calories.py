"""Distribution of one measure parsed from comma-separated numeric text lines.

Lines ``(line_no, line)`` are split on commas and exploded with positions;
tokens that are decimal numbers become values.  Exact quantiles use a
distributed sort with global numbering; approximate ones use mergeable
quantile sketches, for inputs too large to sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.stats import approx_quantiles, exact_quantiles
from quarry.sources.tables import read_table

NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
DEFAULT_PROBS = (0.05, 0.25, 0.5, 0.75, 0.95)


def calorie_values(lines: DataFrame) -> DataFrame:
    """One row per numeric token: line_no, 1-based token position, value."""
    tokens = lines.select("line_no", F.posexplode(F.split("line", ",", -1)).alias("pos", "tok"))
    token = F.regexp_replace("tok", r"(?U)^\s+|\s+$", "")
    return (tokens.select("line_no", (F.col("pos") + 1).cast("int").alias("pos"), token.alias("tok"))
            .where(F.col("tok").rlike(NUMBER_PATTERN))
            .select("line_no", "pos", F.col("tok").cast("double").alias("value")))


def values_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Numeric tokens straight from comma-separated text files (one row per line)."""
    from quarry.sources.files import text_lines

    return calorie_values(text_lines(spark, path, "file").select("line_no", "line"))


def threshold_profile(values: DataFrame, threshold: float = 60.0) -> DataFrame:
    """count, mean - threshold, exact median, share strictly above, population std."""
    median = exact_quantiles(values, "value", [0.5]).select(F.max("value"))
    return values.agg(
        F.count("value").alias("values"),
        (F.avg("value") - F.lit(float(threshold))).alias("mean_minus_threshold"),
        median.scalar().alias("median"),
        F.try_divide(F.count_if(F.col("value") > threshold).cast("double"),
                     F.count("value").cast("double")).alias("share_above"),
        F.stddev_pop("value").alias("std_pop"),
    )


def first_percentile_above(values: DataFrame, threshold: float = 60.0) -> DataFrame:
    """Smallest whole percentile 0..100 whose interpolated value exceeds the threshold."""
    pct = exact_quantiles(values, "value", [p / 100 for p in range(101)])
    above = pct.where(F.col("value") > threshold).select(
        F.round(F.col("p") * 100).cast("int").alias("percentile"), "value")
    return above.orderBy("percentile").limit(1)


def calorie_quantiles(values: DataFrame, probs: Sequence[float] = DEFAULT_PROBS) -> DataFrame:
    return exact_quantiles(values, "value", probs)


def calorie_quantiles_approx(values: DataFrame) -> DataFrame:
    """Percentiles 1..99 from quantile sketches (rank error well under 0.5% of n)."""
    approx = approx_quantiles(values, "value", [p / 100 for p in range(1, 100)])
    return approx.select(F.round(F.col("p") * 100).cast("int").alias("p"), "value")


def _values(spark: SparkSession, folder: str) -> DataFrame:
    return calorie_values(read_table(spark, folder, "calorie_lines"))


def run_calorie_values(spark: SparkSession, folder: str) -> DataFrame:
    return _values(spark, folder)


def run_threshold_profile(spark: SparkSession, folder: str) -> DataFrame:
    return threshold_profile(_values(spark, folder))


def run_first_percentile_above(spark: SparkSession, folder: str) -> DataFrame:
    return first_percentile_above(_values(spark, folder))


def run_calorie_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return calorie_quantiles(_values(spark, folder))


def run_calorie_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return calorie_quantiles_approx(_values(spark, folder))
