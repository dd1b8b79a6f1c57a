"""CSV keeps every value; percentiles that fall on a value are that value; cut-offs are UTC."""

from __future__ import annotations

import datetime as dt
import time

from quarry.functions.dates import utc_time
from quarry.operators.stats import exact_quantiles
from quarry.session import new_output_dir
from quarry.sources.files import csv_strings, csv_typed, csv_write


def test_csv_round_trip_keeps_empty_text_and_null(spark):
    rows = [("a", ""), ("b", None), ("c", ' "x", '), ("d", "two\nlines")]
    path = new_output_dir(spark, "csv")
    csv_write(spark.createDataFrame(rows, "k string, v string"), path)
    assert sorted(map(tuple, csv_typed(spark, path, "k string, v string").collect())) == rows
    assert sorted(map(tuple, csv_strings(spark, path).collect())) == rows


def test_percentile_on_a_value_is_exactly_it(spark):
    # 101 values, so percentile p is the value at place p.
    df = spark.createDataFrame([(float(v + 53),) for v in range(101)], "v double")
    got = {round(r.p * 100): r.value for r in exact_quantiles(df, "v", [p / 100 for p in range(101)]).collect()}
    assert got == {p: float(p + 53) for p in range(101)}


def test_cut_off_does_not_depend_on_the_machine_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        seconds = spark.range(1).select(utc_time(dt.datetime(2024, 9, 1)).cast("long")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert seconds == 1725148800
