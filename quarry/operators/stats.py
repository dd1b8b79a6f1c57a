"""Descriptive statistics that stay distributed.

* ``exact_quantiles``: linear-interpolated percentiles (rank ``p * (n - 1)``)
  from counts per distinct value, so no task holds all values.
* ``approx_quantiles``: Greenwald-Khanna sketches (``percentile_approx``),
  merged partially per task, for inputs too large to sort.
* Grouped percentiles of small-domain measures (ages, hours) use Spark's
  ``percentile``, whose buffer is one counter per distinct value.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import ceil, floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float], p_type: str = "double") -> DataFrame:
    """One row per probability: p, value (linear interpolation between order statistics).

    Equal values are counted first.  Running totals of the counts, per range of
    values and then over all ranges, tell which value stands at a rank.  Ranks
    are exact fractions, so a percentile that falls on a value is that value.
    """
    spark = df.sparkSession
    counts = (df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
              .groupBy("v").agg(F.count("*").alias("times"))
              .repartitionByRange("v").withColumn("part", F.spark_partition_id()))
    checkpoint_root(spark)
    counts = counts.checkpoint()
    parts = counts.groupBy("part").agg(F.sum("times").alias("size"))
    n = parts.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    if not n:
        return spark.createDataFrame([], f"p {p_type}, value double")
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    last = F.sum("times").over(Window.partitionBy("part").orderBy("v"))
    ranked = (counts.withColumn("last", last).join(F.broadcast(parts.select("part", before.alias("before"))), "part")
              .select("v", (F.col("before") + F.col("last")).alias("last"), "times"))
    ranks = {float(p): Fraction(str(p)) * (n - 1) for p in probs}
    wanted = sorted({k for h in ranks.values() for k in (floor(h), ceil(h))})
    held = F.filter(F.array(*(F.lit(k).cast("bigint") for k in wanted)),
                    lambda k: (k < F.col("last")) & (k >= F.col("last") - F.col("times")))
    # At most two values per probability.
    value = {r["rank"]: r["v"] for r in ranked.select("v", F.explode(held).alias("rank")).collect()}
    rows = [(p, value[floor(h)] + float(h - floor(h)) * (value[ceil(h)] - value[floor(h)])) for p, h in ranks.items()]
    return spark.createDataFrame(rows, "p double, value double").select(F.col("p").cast(p_type).alias("p"), "value")


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], by: Sequence[str] = (),
                     accuracy: int = 10_000) -> DataFrame:
    """One row per group and p: an approximate percentile (rank error <= n / accuracy)."""
    ps = F.array(*[F.lit(float(p)) for p in probs])
    est = F.percentile_approx(F.col(col), ps, accuracy)
    grouped = df.where(F.col(col).isNotNull()).groupBy(*by).agg(est.alias("__vals"))
    return grouped.select(*by, F.posexplode("__vals").alias("__i", "value")).select(
        *by, F.element_at(ps, F.col("__i") + 1).alias("p"), "value")


def share(cond: Column) -> Column:
    """Fraction of rows meeting ``cond`` (NULL on no rows)."""
    return F.try_divide(F.count_if(cond).cast("double"), F.count(F.lit(1)).cast("double"))
