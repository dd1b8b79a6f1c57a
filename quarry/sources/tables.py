"""Parquet table access for a folder of ``<name>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_version(spark: SparkSession, folder: str, *names: str) -> str:
    """A text that changes when the files of a table do; reads their listing only."""
    files = [spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{folder.rstrip('/')}/{name}.parquet").select("path", "modificationTime", "length") for name in names]
    return "|".join(str(f.agg(F.count("*"), F.bit_xor(F.xxhash64(*f.columns))).first()) for f in files)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Store a query result as a table (create-as-select) and return the stored table."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def empty_like(df: DataFrame, path: str) -> DataFrame:
    """An empty table with the same schema (a view created before its first refresh)."""
    df.limit(0).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

