"""Land the raw files that the loads start from as typed tables, and profile them.

Order files and reviews arrive as quoted CSV, room and student objects as JSON
arrays, and the rental dump as plain text.  ``write_raw_files`` produces such
files from tables; ``land`` reads them with declared types, which stops at a
malformed CSV row, and stores the typed tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.plans.retail import read_order_files, write_order_files
from quarry.plans.reviews import REVIEW_SCHEMA
from quarry.plans.rooms import ROOM_SCHEMA, STUDENT_SCHEMA
from quarry.session import new_output_dir, run_concurrently
from quarry.sources.files import csv_typed, csv_write, json_array_write, json_records, text_lines, text_lines_write
from quarry.sources.tables import read_table

RAW_TABLES = ["retail_stage", "app_reviews", "rooms", "students", "rental_dump"]
#: Columns that give a row's place in its source, not a value of it.
PLACES = ["rec_no", "line_no"]
#: Longer texts are told apart by their SHA-256 digest, so that profiling moves no long texts.
DIGEST_LENGTH = 64


def write_raw_files(tables: dict[str, DataFrame], root: str) -> None:
    """The tables as the files in which their sources send them, one folder each under ``root``."""
    run_concurrently({
        "retail_stage": lambda: write_order_files(tables["retail_stage"], f"{root}/retail_stage"),
        "app_reviews": lambda: csv_write(tables["app_reviews"], f"{root}/app_reviews"),
        "rooms": lambda: json_array_write(tables["rooms"], f"{root}/rooms"),
        "students": lambda: json_array_write(tables["students"], f"{root}/students"),
        "rental_dump": lambda: text_lines_write(tables["rental_dump"], f"{root}/rental_dump", "dump_file", "line_no"),
    })


def land(spark: SparkSession, raw: str, root: str) -> dict[str, DataFrame]:
    """Read the raw files under ``raw`` and store them as typed tables ``<root>/<name>.parquet``."""
    files = {
        "retail_stage": read_order_files(spark, f"{raw}/retail_stage"),
        "app_reviews": csv_typed(spark, f"{raw}/app_reviews", REVIEW_SCHEMA, mode="FAILFAST"),
        "rooms": json_records(spark, f"{raw}/rooms", ROOM_SCHEMA),
        "students": json_records(spark, f"{raw}/students", STUDENT_SCHEMA),
        "rental_dump": text_lines(spark, f"{raw}/rental_dump"),
    }
    run_concurrently({name: (lambda df=df, name=name: df.write.parquet(f"{root}/{name}.parquet"))
                      for name, df in files.items()})
    return {name: read_table(spark, root, name) for name in files}


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, distinct values and the longest text.

    All columns of all tables go through one aggregation: first equal values
    are counted, then the values of each column.
    """
    def values(name: str, table: DataFrame) -> DataFrame:
        columns = []
        for field in table.schema.fields:
            if field.name not in PLACES:
                value = F.col(field.name).cast("string")
                text = isinstance(field.dataType, StringType)
                columns.append(F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.when(F.length(value) > DIGEST_LENGTH, F.sha2(value, 256)).otherwise(value).alias("value"),
                    (F.length(value) if text else F.lit(None).cast("int")).alias("length")))
        return table.select(F.lit(name).alias("table_name"), F.inline(F.array(*columns)))

    counted = (reduce(DataFrame.unionByName, [values(*item) for item in tables.items()])
               .groupBy("table_name", "column_name", "value", (F.col("length") > DIGEST_LENGTH).alias("digest"))
               .agg(F.count("*").alias("rows"), F.max("length").alias("length")))
    return counted.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_values"), F.max("length").alias("longest"))


def landed_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Write the tables of ``folder`` as raw files, then land these."""
    root = new_output_dir(spark, "landing")
    write_raw_files({name: read_table(spark, folder, name) for name in RAW_TABLES}, f"{root}/raw")
    return land(spark, f"{root}/raw", f"{root}/tables")


def run_raw_files_landing(spark: SparkSession, folder: str) -> DataFrame:
    return profile(landed_tables(spark, folder))
