"""The raw flights table at past times: what changed in between, and bulk updates that can be undone.

The change feed is the table's history.  An update is stored as further changes
that follow it, a DELETE with the old row and an INSERT with the new one, so
undoing it takes nothing but the history.  Times are those of the feed's own
clock, whatever the session's time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.columns import update_where
from quarry.operators.warehouse import assign_keys
from quarry.session import new_output_dir
from quarry.sources.tables import materialize, read_table

CHANGE_COLUMNS = ["change_id", "change_action", "change_is_update", "change_ts"]
FROM, TO = dt.datetime(2024, 2, 15), dt.datetime(2024, 3, 15)


def _clock(moment: dt.datetime) -> Column:
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def _last_change(moment: dt.datetime) -> Column:
    """Aggregate: a row's latest change up to ``moment`` as a struct, INSERT after DELETE."""
    order = F.struct("change_ts", F.col("change_action") == "INSERT", "change_id")
    return F.max_by(F.struct("*"), F.when(F.col("change_ts").cast("timestamp_ntz") <= _clock(moment), order))


def rows_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The table's rows at ``moment``, each with the change that made it what it was."""
    last = history.where(F.col("change_ts").cast("timestamp_ntz") <= _clock(moment)).groupBy("row_index").agg(
        _last_change(moment).alias("last"))
    return last.where("last.change_action = 'INSERT'").select("last.*")


def changes_between(history: DataFrame, from_ts: dt.datetime = FROM, to_ts: dt.datetime = TO) -> DataFrame:
    """Rows that were added, removed or changed between two times, with the names of the changed columns.

    Both states come from one grouping of the changes up to the later time.
    """
    compared = sorted(set(history.columns) - {*CHANGE_COLUMNS, "row_index"})
    both = (history.where(F.col("change_ts").cast("timestamp_ntz") <= _clock(max(from_ts, to_ts))).groupBy("row_index")
            .agg(_last_change(from_ts).alias("old"), _last_change(to_ts).alias("new")))
    was, now = (F.coalesce(F.col(f"{side}.change_action") == "INSERT", F.lit(False)) for side in ("old", "new"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared]))
    columns = F.when(was & now, differing).otherwise(F.array().cast("array<string>"))
    change = F.when(was & ~now, "removed").when(~was & now, "added").when(was & now & (F.size("changed_columns") > 0), "changed")
    return both.withColumn("changed_columns", columns).select(
        "row_index", change.alias("change"), "changed_columns", F.when(was, F.col("old.flight_status")).alias("old_status"),
        F.when(now, F.col("new.flight_status")).alias("new_status")).where("change IS NOT NULL")


def _replacing(history: DataFrame, old: DataFrame, new: DataFrame, moment: dt.datetime) -> DataFrame:
    """Changes at ``moment`` that replace the rows ``old`` by ``new``, numbered after all of ``history``."""
    changes = [rows.withColumns({"change_action": F.lit(action), "change_is_update": F.lit(True),
                                 "change_ts": _clock(moment).cast(history.schema["change_ts"].dataType)}).drop("change_id")
               for action, rows in (("DELETE", old), ("INSERT", new))]
    order = [F.col("row_index"), F.col("change_action")]
    return assign_keys(changes[0].unionByName(changes[1]), history, "change_id", order).select(*history.columns)


def bulk_update(history: DataFrame, moment: dt.datetime, condition: Column, values: Mapping[str, object]) -> DataFrame:
    """Changes that give all rows meeting ``condition`` at ``moment`` new values."""
    hit = rows_as_of(history, moment).where(condition)
    return _replacing(history, hit, update_where(hit, F.lit(True), values, stamp_col=None), moment)


def undo_update(history: DataFrame, update: DataFrame, moment: dt.datetime) -> DataFrame:
    """Changes at ``moment`` that take an update back where nothing has changed the row since.

    ``history`` includes ``update``.  The old rows are those that the update deleted.
    """
    standing = rows_as_of(history, moment).join(update.select("change_id"), "change_id", "left_semi")
    before = update.where("change_action = 'DELETE'").join(standing.select("row_index"), "row_index", "left_semi")
    return _replacing(history, standing, before, moment)


def update_and_undo(spark: SparkSession, feed: DataFrame, root: str, condition: Column, values: Mapping[str, object],
                    update_ts: dt.datetime = FROM, undo_ts: dt.datetime = TO) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store an update and its undoing under ``root``; returns the whole history, the update and the undoing."""
    update = materialize(bulk_update(feed, update_ts, condition, values), f"{root}/update")
    undone = materialize(undo_update(feed.unionByName(update), update, undo_ts), f"{root}/undo")
    return feed.unionByName(update).unionByName(undone), update, undone


def update_outcome(history: DataFrame, update: DataFrame, undone: DataFrame, moment: dt.datetime) -> DataFrame:
    """What became of each updated row: restored, changed by others since, or deleted."""
    rows = update.where("change_action = 'INSERT'").select("row_index")
    now = rows_as_of(history, moment).select("row_index", "nationality", F.lit(True).alias("exists"))
    restored = undone.where("change_action = 'INSERT'").select("row_index", F.lit(True).alias("restored"))
    outcome = F.when(F.col("restored"), "restored").when(F.col("exists"), "changed").otherwise("deleted")
    return rows.join(now, "row_index", "left").join(restored, "row_index", "left").select(
        "row_index", outcome.alias("outcome"), "nationality")


def run_flight_changes_between(spark: SparkSession, folder: str) -> DataFrame:
    return changes_between(read_table(spark, folder, "flight_feed"))


def run_flight_update_undo(spark: SparkSession, folder: str) -> DataFrame:
    """Make all delayed flights Kryptonian by mistake, and take that back a month later."""
    history, update, undone = update_and_undo(
        spark, read_table(spark, folder, "flight_feed"), new_output_dir(spark, "flight-update"),
        F.col("flight_status") == "Delayed", {"nationality": "Kryptonian"})
    return update_outcome(history, update, undone, TO)
