"""Physical-plan checks: JVM-only execution, no all-pairs joins, pruning reaches the scan."""

from __future__ import annotations

import importlib
import inspect

import pytest

from quarry.plans import rental_reports, rentals
from quarry.session import new_output_dir

MODULES = ["rentals", "arrays", "calories", "census", "salaries", "reviews", "rooms", "flights", "retail",
           "availability", "flight_history", "landing", "review_reports"]
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas"]
ALL_PAIRS = ["CartesianProduct", "BroadcastNestedLoopJoin"]


def jobs():
    for module in MODULES:
        mod = importlib.import_module(f"quarry.plans.{module}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == mod.__name__:
                yield f"{module}.{name}", fn


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", list(jobs()), ids=[n for n, _ in jobs()])
def test_no_python_and_no_all_pairs(spark, small_dir, name, fn):
    plan = plan_text(fn(spark, small_dir))
    assert not [node for node in PYTHON_NODES if node in plan]
    assert not [node for node in ALL_PAIRS if node in plan]


def test_month_filter_prunes_payment_partitions(spark, small_dir):
    t = rentals._tables(spark, small_dir)
    path = new_output_dir(spark, "test-pruning")
    rental_reports.payments_monthly(spark, t, path)
    df = rental_reports.revenue_by_month_and_store(spark.read.parquet(path), t, months=["2024-03"])
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(month" in plan and "2024-03" in plan
    assert {r.month for r in df.collect()} == {"2024-03"}


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(rentals.run_top_revenue_category(spark, small_dir))
    assert "ReadSchema: struct<rental_id:bigint,amount:decimal(5,2)>" in plan


def test_hot_key_operators_aggregate_before_shuffling(spark):
    from pyspark.sql import functions as F

    from quarry.operators.relational import first_per_key, last_per_key, rows_at_group_max

    # A third of the rows share one key.
    df = spark.range(0, 3000, 1, 6).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
    first = first_per_key(df, ["k"], [F.col("v")])
    last = last_per_key(df, ["k"], [F.col("v")])
    top = rows_at_group_max(df, ["k"], "v")
    assert {r.k: r.v for r in first.collect()}[0] == 0
    assert {r.k: r.v for r in last.collect()}[0] == 2997
    assert top.where("k = 0").collect()[0].v == 2997
    for frame, fn in [(first, "partial_min_by"), (last, "partial_max_by"), (top, "partial_max")]:
        assert fn in plan_text(frame)


def test_as_of_filter_reaches_the_scan(spark, small_dir):
    from quarry.plans import flights

    plan = plan_text(flights.run_flight_state_as_of(spark, small_dir))
    assert "PushedFilters: [IsNotNull(change_ts), LessThanOrEqual(change_ts" in plan


def formatted_plan(df) -> str:
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_month_window_reaches_the_scan(spark, small_dir):
    plan = formatted_plan(rentals.run_rewards_report(spark, small_dir))
    assert "GreaterThanOrEqual(payment_date,2024-03-01" in plan and "LessThan(payment_date,2024-04-01" in plan
