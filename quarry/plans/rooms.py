"""Rooms and students: keyed load with quarantine, occupancy and age reports.

The load keeps, per id, the object with the lowest source position
(``rec_no``) through a partially aggregated ``min_by``; invalid student
objects never compete and go to a quarantine table with their reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import age_years, iso_date_prefix
from quarry.functions.text import trim_space
from quarry.operators.relational import first_per_key, numbered_top_k
from quarry.session import new_output_dir, run_concurrently
from quarry.sources.files import export_reports
from quarry.sources.tables import read_table, table_version

VALID_SEXES = ["M", "F"]
DEFAULT_AS_OF = dt.date(2025, 1, 1)

ROOM_SCHEMA = "rec_no BIGINT, id BIGINT, name STRING"
STUDENT_SCHEMA = "rec_no BIGINT, id BIGINT, name STRING, birthday STRING, sex STRING, room BIGINT"


def load_rooms(rooms: DataFrame) -> DataFrame:
    """One room per id: the object with the lowest rec_no; its name kept as given."""
    return first_per_key(rooms.select("id", "name", "rec_no"), ["id"], [F.col("rec_no")]).select(
        "id", "name")


def check_students(students: DataFrame, rooms: DataFrame) -> DataFrame:
    """Students with parsed fields and the first rule each breaks (NULL when valid)."""
    room_ids = rooms.select(F.col("id").alias("__room")).distinct()
    birthday = iso_date_prefix(F.col("birthday"))
    sex = F.upper(trim_space(F.col("sex")))
    checked = (students.join(room_ids, students["room"] == room_ids["__room"], "left")
               .select("rec_no", "id", "name", F.col("birthday").alias("birthday_text"),
                       birthday.alias("birthday"), sex.alias("sex"), F.col("sex").alias("sex_text"),
                       "room", "__room"))
    reason = (F.when(F.col("birthday").isNull(), F.lit("birthday"))
              .when(~F.col("sex").isin(VALID_SEXES) | F.col("sex").isNull(), F.lit("sex"))
              .when(F.col("room").isNotNull() & F.col("__room").isNull(), F.lit("room")))
    return checked.withColumn("reason", reason).drop("__room")


def load_students(students: DataFrame, rooms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded students, quarantined objects with reasons)."""
    checked = check_students(students, rooms)
    valid = checked.where(F.col("reason").isNull()).select("rec_no", "id", "name", "birthday", "sex", "room")
    loaded = first_per_key(valid, ["id"], [F.col("rec_no")]).select("id", "name", "birthday", "sex", "room")
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "rec_no", "id", "name", F.col("birthday_text").alias("birthday"),
        F.col("sex_text").alias("sex"), "room", "reason")
    return loaded, rejected


def write_load(spark: SparkSession, rooms: DataFrame, students: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the room, student and quarantine tables; returns their paths."""
    loaded_rooms = load_rooms(rooms)
    paths = {name: f"{out_dir}/{name}" for name in ("room", "student", "student_rejects")}
    loaded_rooms.write.parquet(paths["room"])
    room_table = spark.read.parquet(paths["room"])
    loaded, rejected = load_students(students, room_table)
    run_concurrently({"student": lambda: loaded.write.parquet(paths["student"]),
                      "student_rejects": lambda: rejected.write.parquet(paths["student_rejects"])})
    return paths


def room_occupancy(rooms: DataFrame, students: DataFrame) -> DataFrame:
    counts = (students.where(F.col("room").isNotNull()).groupBy(F.col("room").alias("id"))
              .agg(F.count(F.lit(1)).alias("n")))
    return rooms.join(counts, "id", "left").select(
        "id", "name", F.coalesce("n", F.lit(0)).alias("student_count_in_room"))


def _ages(students: DataFrame, as_of: dt.date) -> DataFrame:
    return students.where(F.col("room").isNotNull()).select(
        F.col("room").alias("id"), age_years(F.col("birthday"), F.lit(as_of)).alias("age"))


def youngest_rooms(rooms: DataFrame, students: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                   k: int = 5) -> DataFrame:
    means = _ages(students, as_of).groupBy("id").agg(F.avg("age").alias("avg_age"))
    per_room = rooms.join(means, "id", "left")
    return numbered_top_k(per_room, [F.col("avg_age").asc_nulls_last(), F.col("id").asc()], k).select(
        "rank", "id", "name", "avg_age")


def widest_age_gap(rooms: DataFrame, students: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                   k: int = 5) -> DataFrame:
    gaps = (_ages(students, as_of).groupBy("id")
            .agg((F.max("age") - F.min("age")).cast("int").alias("age_difference")))
    per_room = rooms.join(gaps, "id")
    return numbered_top_k(per_room, [F.col("age_difference").desc(), F.col("id").asc()], k).select(
        "rank", "id", "name", "age_difference")


def mixed_rooms(rooms: DataFrame, students: DataFrame) -> DataFrame:
    mixed = (students.where(F.col("room").isNotNull()).groupBy(F.col("room").alias("id"))
             .agg(F.count_distinct("sex").alias("sexes")).where(F.col("sexes") > 1))
    return rooms.join(mixed.select("id"), "id", "left_semi").select("id", "name")


def export_room_reports(spark: SparkSession, rooms: DataFrame, students: DataFrame, prefix: str) -> DataFrame:
    """Write the four room reports as JSON and XML; returns rows written per report and format."""
    reports = {
        "room_occupancy": room_occupancy(rooms, students),
        "youngest_rooms": youngest_rooms(rooms, students),
        "widest_age_gap": widest_age_gap(rooms, students),
        "mixed_rooms": mixed_rooms(rooms, students),
    }
    counts = []
    for fmt in ("json", "xml"):
        paths = export_reports(reports, fmt, f"{prefix}/{fmt}")
        for name, path in paths.items():
            schema = reports[name].schema
            if fmt == "json":
                back = spark.read.schema(schema).json(path)
            else:
                back = spark.read.format("xml").option("rowTag", "item").schema(schema).load(path)
            counts.append(back.agg(F.count(F.lit(1)).alias("rows_written"))
                          .select(F.lit(name).alias("report"), F.lit(fmt).alias("format"), "rows_written"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


_LOADS: dict[tuple[str, str, str], dict[str, str]] = {}


def loaded_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Room and student tables of ``folder``, loaded once per session."""
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), table_version(spark, folder, "rooms", "students"))
    if key not in _LOADS:
        _LOADS[key] = write_load(spark, read_table(spark, folder, "rooms"),
                                 read_table(spark, folder, "students"), new_output_dir(spark, "rooms"))
    paths = _LOADS[key]
    return spark.read.parquet(paths["room"]), spark.read.parquet(paths["student"])


def run_rooms_students_load(spark: SparkSession, folder: str) -> DataFrame:
    return loaded_tables(spark, folder)[1]


def run_room_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return room_occupancy(*loaded_tables(spark, folder))


def run_youngest_rooms(spark: SparkSession, folder: str) -> DataFrame:
    return youngest_rooms(*loaded_tables(spark, folder))


def run_widest_age_gap(spark: SparkSession, folder: str) -> DataFrame:
    return widest_age_gap(*loaded_tables(spark, folder))


def run_mixed_rooms(spark: SparkSession, folder: str) -> DataFrame:
    return mixed_rooms(*loaded_tables(spark, folder))


def run_room_reports_export(spark: SparkSession, folder: str) -> DataFrame:
    rooms, students = loaded_tables(spark, folder)
    return export_room_reports(spark, rooms, students, new_output_dir(spark, "room_reports"))
