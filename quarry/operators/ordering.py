"""Distributed global numbering.

``global_row_number`` numbers rows 1..n in a total order without funnelling
them through one task: the frame is range-partitioned by the sort, every row
gets its partition-local index from ``monotonically_increasing_id`` (which is
``partition_index << 33`` plus the index inside the partition), per-partition
counts are summed into offsets (one row per partition, so the broadcast is
bounded by the partition count), and each row adds its partition's offset.
The sorted, id-stamped frame is checkpointed so the ids are fixed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import checkpoint_root


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_no") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (a total order)."""
    checkpoint_root(df.sparkSession)
    stamped = (df.orderBy(*order)
               .withColumn("__pid", F.spark_partition_id())
               .withColumn("__mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    per_part = stamped.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = per_part.select(
        "__pid",
        F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"))
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    return (stamped.join(F.broadcast(offsets), "__pid")
            .withColumn(name, F.col("__offset") + local + 1)
            .drop("__pid", "__mid", "__offset"))


def running_total(df: DataFrame, by: Sequence[str], order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over a group's rows up to this one; ``order`` is unique in a group.

    Groups are sorted over all tasks, however large one is.  A task sums its own
    rows.  A group that continues from earlier tasks also gets their totals; at
    most one group does so per task, which bounds the broadcast.  Keys are not NULL.
    """
    checkpoint_root(df.sparkSession)
    placed = df.orderBy(*by, order).withColumn("__pid", F.spark_partition_id()).checkpoint(eager=True)
    part = Window.partitionBy("__pid", *by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy(*by, "__pid").agg(F.sum(value).alias("__sum"))
               .withColumn("__before", F.sum("__sum").over(earlier)).where("__before IS NOT NULL").drop("__sum"))
    return (placed.withColumn(name, F.sum(value).over(part)).join(F.broadcast(carried), ["__pid", *by], "left")
            .withColumn(name, F.col(name) + F.coalesce("__before", F.lit(0))).drop("__pid", "__before"))
