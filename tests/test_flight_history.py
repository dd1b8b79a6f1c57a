"""Past states of the flights table, and an update that is undone; the changes are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.plans import flight_history as history
from quarry.sources.tables import read_table

SCHEMA = ("change_id long, change_action string, change_is_update boolean, change_ts timestamp_ntz, row_index long, "
          "flight_status string, nationality string")


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


def feed(spark):
    def insert(i, at, row, status, nation="X", action="INSERT"):
        return (i, action, False, day(at), row, status, nation)
    return spark.createDataFrame([
        insert(1, 1, 1, "Delayed"), insert(2, 1, 2, "Delayed", None), insert(3, 1, 3, "On Time"), insert(4, 1, 4, "Delayed"),
        insert(4, 1, 4, "Delayed"), insert(5, 6, 2, "Delayed", None, "DELETE"), insert(6, 6, 2, "delayed", "Y"),
        insert(7, 7, 4, "Delayed", "X", "DELETE"), insert(8, 8, 5, "Delayed"),
        insert(9, 6, 3, "On Time", "X", "DELETE"), insert(10, 7, 3, "On Time"), insert(11, 9, 1, "Delayed", "Z")], SCHEMA)


def test_changes_between_two_times(spark):
    found = {tuple(r) for r in history.changes_between(feed(spark), day(5), day(8)).selectExpr(
        "row_index", "change", "array_join(changed_columns, ' ')", "old_status", "new_status").collect()}
    assert found == {(2, "changed", "flight_status nationality", "Delayed", "delayed"), (4, "removed", "", "Delayed", None),
                     (5, "added", "", None, "Delayed")}
    back = {(r.row_index, r.change) for r in history.changes_between(feed(spark), day(8), day(5)).collect()}
    assert back == {(2, "changed"), (4, "added"), (5, "removed")}
    assert history.changes_between(feed(spark), day(8), day(8)).isEmpty()


def test_undoing_keeps_changes_made_since(spark, tmp_path):
    all_, update, undone = history.update_and_undo(
        spark, feed(spark), str(tmp_path / "h"), F.col("flight_status") == "Delayed", {"nationality": "K"}, day(6 - 1), day(8))
    assert {r.nationality for r in history.rows_as_of(all_, day(5)).where("flight_status = 'Delayed'").collect()} == {"K"}
    outcome = {tuple(r) for r in history.update_outcome(all_, update, undone, day(8)).collect()}
    assert outcome == {(1, "restored", "X"), (2, "changed", "Y"), (4, "deleted", None)}


def test_undone_table_equals_the_one_without_the_update(spark, small_dir, tmp_path):
    given = read_table(spark, small_dir, "flight_feed")
    all_, update, _ = history.update_and_undo(
        spark, given, str(tmp_path / "h"), F.col("flight_status") == "Delayed", {"nationality": "K"})
    assert update.count() > 0

    def table(changes):
        rows = history.rows_as_of(changes, history.TO).drop(*history.CHANGE_COLUMNS)
        return sorted(map(str, rows.collect()))

    assert table(all_) == table(given)
