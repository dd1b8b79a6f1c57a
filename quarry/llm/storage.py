"""Written tables between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.sources.tables import materialize


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a step's result, read it back, and let Spark delete the shuffle files that led to it.

    Spark deletes these only once its driver has collected the objects of the
    finished job as garbage, which may take long while little happens there.
    """
    table = materialize(df, path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return table
