"""Flight warehouse against a batch-by-batch Python implementation of the same rules."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from quarry.plans import flights
from quarry.session import new_output_dir
from quarry.sources.tables import read_table


def sequential(feed: pd.DataFrame):
    changes = feed.drop_duplicates("change_id").copy()
    changes["batch_date"] = changes["change_ts"].dt.date
    passengers, pilots, airports = {}, set(), {}
    facts, log = {}, []
    for batch, rows in sorted(changes.groupby("batch_date"), key=lambda kv: kv[0]):
        staged = rows[rows["change_action"] == "INSERT"].sort_values("change_id")
        for r in staged.itertuples():
            if r.passenger_id is not None and r.passenger_id not in passengers:
                passengers[r.passenger_id] = r
            if r.pilot_name is not None:
                pilots.add(r.pilot_name)
        new_airports = {}
        for r in staged.itertuples():
            if r.airport_name is not None and r.airport_name not in airports and r.airport_name not in new_airports:
                new_airports[r.airport_name] = r.continents
        for r in staged.itertuples():
            if r.arrival_airport is not None and r.arrival_airport not in airports \
                    and r.arrival_airport not in new_airports:
                new_airports[r.arrival_airport] = None
        airports.update(new_airports)
        for r in staged.itertuples():
            facts[r.change_id] = (r.passenger_id, r.airport_name,
                                  r.arrival_airport if r.arrival_airport in airports else None,
                                  r.pilot_name, r.departure_date, r.flight_status, r.ticket_type,
                                  airports.get(r.airport_name))
        log.append((batch, "raw_to_staging", len(staged)))
        log.append((batch, "staging_to_analytics", len(staged)))
    return facts, log, changes


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    feed = read_table(spark, small_dir, "flight_feed")
    wh = flights.FlightWarehouse(spark, new_output_dir(spark, "test-flights"))
    wh.run(feed)
    return wh, sequential(feed.toPandas())


def _day(value):
    return None if value is None or pd.isna(value) else (value if isinstance(value, dt.date) else value.date())


def test_fact_matches_sequential_batches(loaded):
    wh, (facts, _, _) = loaded
    got = {r.change_id: (r.passenger_id, r.departure_airport, r.arrival_airport, r.pilot_name,
                         r.departure_date, r.flight_status, r.ticket_type, r.departure_continent)
           for r in wh.fact_view().collect()}
    want = {k: (*v[:4], _day(v[4]), *v[5:]) for k, v in facts.items()}
    assert got == want


def test_log_counts(loaded):
    wh, (_, log, _) = loaded
    got = {(r.batch_date, r.procedure_name): r.rows_inserted for r in wh.log().collect()}
    assert got == {(b, p): n for b, p, n in log}


def test_dimension_keys_unique_and_rerun_adds_nothing(spark, small_dir, loaded):
    wh = loaded[0]
    for name, key, natural in [("dim_passenger", "passenger_key", "passenger_id"),
                               ("dim_pilot", "pilot_key", "pilot_name"),
                               ("dim_airport", "airport_key", "airport_name")]:
        dim = wh.table(name)
        assert dim.count() == dim.select(key).distinct().count() == dim.select(natural).distinct().count()
    before = {n: wh.table(n).count() for n in ("dim_passenger", "fact_flights", "etl_log")}
    wh.run(read_table(spark, small_dir, "flight_feed"))
    assert {n: wh.table(n).count() for n in before} == before


def test_state_as_of_matches_replay(spark, small_dir, loaded):
    changes = loaded[1][2]
    as_of = pd.Timestamp(flights.DEFAULT_AS_OF)
    seen = changes[changes["change_ts"] <= as_of].copy()
    seen["rank"] = (seen["change_action"] == "INSERT").astype(int)
    latest = seen.sort_values(["change_ts", "rank", "change_id"]).groupby("row_index").tail(1)
    want = {r.row_index: (r.passenger_id, r.flight_status)
            for r in latest.itertuples() if r.change_action == "INSERT"}
    got = {r.row_index: (r.passenger_id, r.flight_status)
           for r in flights.flight_state_as_of(read_table(spark, small_dir, "flight_feed")).collect()}
    assert got == want


def test_role_filter(spark, loaded):
    wh = loaded[0]
    # Made-up grants for the test: one role with two continents, one padded value.
    grants = spark.createDataFrame([("R1", "Europe"), ("R1", "Asia "), ("R2", None)],
                                   "role_name string, allowed_continent string")
    facts = wh.fact_view()
    r1 = flights.rows_for_role(facts, grants, "R1", "departure_continent")
    assert r1.count() == facts.where("departure_continent = 'Europe'").count()
    for role in ("R1", "R2", "NOBODY", "ACCOUNTADMIN"):
        got = sorted(map(str, flights.flights_for_role(wh, grants, role).collect()))
        want = flights.rows_for_role(facts, grants, role, "departure_continent").collect()
        assert got == sorted(map(str, want)), role
    assert flights.rows_for_role(facts, grants, "R2", "departure_continent").count() == 0
    assert flights.rows_for_role(facts, grants, "NOBODY", "departure_continent").count() == 0
    assert flights.rows_for_role(facts, grants, "ACCOUNTADMIN", "departure_continent").count() == facts.count()


def test_feed_violations(spark, small_dir, loaded):
    changes = loaded[1][2]
    want = set()
    for r in changes.itertuples():
        if r.departure_date is None or pd.isna(r.departure_date):
            want.add((r.change_id, "notnull:departure_date"))
        if pd.isna(r.age) or not (0 <= r.age <= 120):
            want.add((r.change_id, "range:age"))
        if r.change_action not in ("INSERT", "DELETE"):
            want.add((r.change_id, "domain:change_action"))
        if r.arrival_airport is None or r.arrival_airport == "0":
            want.add((r.change_id, "domain:arrival_airport"))
    got = {(r.change_id, r.rule)
           for r in flights.flight_feed_violations(read_table(spark, small_dir, "flight_feed")).collect()}
    assert got == want


def test_second_run_consumes_only_new_changes(spark, small_dir, loaded):
    from pyspark.sql import functions as F

    feed = read_table(spark, small_dir, "flight_feed")
    cut = feed.select(F.to_date("change_ts").alias("d")).distinct().orderBy("d").collect()
    middle = cut[len(cut) // 2].d
    wh = flights.FlightWarehouse(spark, new_output_dir(spark, "test-flights-two-runs"))
    wh.run(feed.where(F.to_date("change_ts") < F.lit(middle)))
    first_offset = wh.offset()
    wh.run(feed)
    assert wh.offset() > first_offset
    staged = wh.table("staged_archive")
    assert staged.count() == staged.select("change_id").distinct().count()
    single = loaded[0]
    assert sorted(r.change_id for r in staged.select("change_id").collect()) == \
        sorted(r.change_id for r in single.table("staged_archive").select("change_id").collect())
    assert wh.fact_view().exceptAll(single.fact_view()).count() == 0
    assert single.fact_view().exceptAll(wh.fact_view()).count() == 0
    log = wh.log()
    assert log.count() == log.select("batch_date", "procedure_name").distinct().count()


def _warehouse_ids(wh):
    return sorted(r.change_id for r in wh.table("fact_flights").select("change_id").collect())


def test_lower_change_ids_after_higher_ones_are_loaded(spark, small_dir, loaded):
    feed = read_table(spark, small_dir, "flight_feed")
    middle = feed.selectExpr("percentile_approx(change_id, 0.5)").first()[0]
    wh = flights.FlightWarehouse(spark, new_output_dir(spark, "test-flights-order"))
    wh.run(feed.where(f"change_id > {middle}"))
    wh.run(feed.where(f"change_id <= {middle}"))
    assert _warehouse_ids(wh) == sorted(loaded[1][0])


@pytest.mark.parametrize("stop", ["changes", "staged_archive", "dim_pilot", "fact_flights"])
def test_a_load_that_stops_after_a_write_is_finished_by_the_next(spark, small_dir, loaded, monkeypatch, stop):
    feed = read_table(spark, small_dir, "flight_feed")
    middle = feed.selectExpr("percentile_approx(change_id, 0.5)").first()[0]
    wh = flights.FlightWarehouse(spark, new_output_dir(spark, "test-flights-stop"))
    write, add = flights.FlightWarehouse._write_partitions, flights.FlightWarehouse._add_members

    def stopping(original):
        def run(self, *args):
            original(self, *args)
            if stop in args:
                raise InterruptedError(stop)
        return run

    with monkeypatch.context() as patched:
        patched.setattr(flights.FlightWarehouse, "_write_partitions", stopping(write))
        patched.setattr(flights.FlightWarehouse, "_add_members", stopping(add))
        with pytest.raises(InterruptedError):
            wh.run(feed.where(f"change_id <= {middle}"))
    wh.run(feed)
    assert _warehouse_ids(wh) == sorted(loaded[1][0])
    log = {(r.batch_date, r.procedure_name): r.rows_inserted for r in wh.log().collect()}
    assert log == {(batch, step): count for batch, step, count in loaded[1][1]}
