"""Room and student load: first object wins, quarantine reasons, completed-year ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions.dates import age_years
from quarry.plans import rooms
from quarry.session import new_output_dir


def test_completed_years_around_leap_day(spark):
    df = spark.createDataFrame([(dt.date(2020, 2, 29), dt.date(2021, 2, 28)),
                                (dt.date(2020, 2, 29), dt.date(2021, 3, 1))], "b date, a date")
    assert [r.age for r in df.select(age_years(F.col("b"), F.col("a")).alias("age")).collect()] == [0, 1]


def test_load_rules_and_reports(spark):
    # Made-up rooms and students for the test.
    room_rows = [(1, 10, "Room A"), (2, 11, "Room B "), (3, 10, "Room A again"), (4, 12, "Empty")]
    student_rows = [
        (1, 100, "Ann", "2000-05-01T00:00:00.000000", "f", 10),
        (2, 101, "Bob", "2001-02-30", "M", 10),
        (3, 101, "Bob", "2001-02-03", " m", 11),
        (4, 102, "Cid", None, "M", 11),
        (5, 103, "Dee", "1999-01-01", "X", 11),
        (6, 104, "Eve", "1990-01-01", "F", 99),
        (7, 100, "Ann later", "2000-05-01", "F", 11),
        (8, 105, "Fay", "1980-06-15", "F", None),
    ]
    room_df = spark.createDataFrame(room_rows, "rec_no bigint, id bigint, name string")
    student_df = spark.createDataFrame(
        student_rows, "rec_no bigint, id bigint, name string, birthday string, sex string, room bigint")
    paths = rooms.write_load(spark, room_df, student_df, new_output_dir(spark, "test-rooms"))
    loaded_rooms = {r.id: r.name for r in spark.read.parquet(paths["room"]).collect()}
    assert loaded_rooms == {10: "Room A", 11: "Room B ", 12: "Empty"}
    students = {r.id: (r.name, r.sex, r.room) for r in spark.read.parquet(paths["student"]).collect()}
    assert students == {100: ("Ann", "F", 10), 101: ("Bob", "M", 11), 105: ("Fay", "F", None)}
    reasons = {r.rec_no: r.reason for r in spark.read.parquet(paths["student_rejects"]).collect()}
    assert reasons == {2: "birthday", 4: "birthday", 5: "sex", 6: "room"}

    room_t, student_t = spark.read.parquet(paths["room"]), spark.read.parquet(paths["student"])
    occupancy = {r.id: r.student_count_in_room for r in rooms.room_occupancy(room_t, student_t).collect()}
    assert occupancy == {10: 1, 11: 1, 12: 0}
    young = [(r.rank, r.id) for r in rooms.youngest_rooms(room_t, student_t).orderBy("rank").collect()]
    assert young == [(1, 11), (2, 10), (3, 12)]
    assert rooms.mixed_rooms(room_t, student_t).count() == 0
    export = rooms.export_room_reports(spark, room_t, student_t, new_output_dir(spark, "test-export"))
    counts = {(r.report, r.format): r.rows_written for r in export.collect()}
    assert counts[("room_occupancy", "json")] == counts[("room_occupancy", "xml")] == 3


def test_load_from_json_arrays(spark, small_dir):
    import json
    import os
    import tempfile

    from quarry.sources.files import json_records
    from quarry.sources.tables import read_table

    folder = tempfile.mkdtemp(prefix="quarry-json-")
    for name in ("rooms", "students"):
        table = read_table(spark, small_dir, name)
        records = [r.asDict() for r in table.orderBy("rec_no").collect()]
        with open(os.path.join(folder, f"{name}.json"), "w") as fh:
            json.dump(records, fh, ensure_ascii=False)
    room_df = json_records(spark, f"{folder}/rooms.json", read_table(spark, small_dir, "rooms").schema)
    student_df = json_records(spark, f"{folder}/students.json", read_table(spark, small_dir, "students").schema)
    from_json = rooms.write_load(spark, room_df, student_df, new_output_dir(spark, "test-json-load"))
    from_table = rooms.write_load(spark, read_table(spark, small_dir, "rooms"),
                                  read_table(spark, small_dir, "students"), new_output_dir(spark, "test-table-load"))
    for name in ("room", "student", "student_rejects"):
        a, b = spark.read.parquet(from_json[name]), spark.read.parquet(from_table[name])
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
