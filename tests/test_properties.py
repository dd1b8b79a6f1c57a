"""Property tests: operators against plain-Python definitions on generated inputs."""

from __future__ import annotations

import itertools

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.relational import first_per_key, top_n_with_ties
from quarry.operators.stats import exact_quantiles
from quarry.plans import arrays, rental_load, rentals

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
series = st.lists(st.integers(min_value=0, max_value=4), min_size=0, max_size=12)


@SETTINGS
@given(st.lists(series, min_size=1, max_size=5))
def test_runs_match_groupby(spark, rows):
    df = spark.createDataFrame([(i, 0, r) for i, r in enumerate(rows)],
                               "array_id bigint, row_idx int, vals array<bigint>")
    got = sorted((r.array_id, r.run_no, r.value, r.length) for r in arrays.equal_runs(df).collect())
    want = sorted((i, k + 1, v, len(list(g))) for i, r in enumerate(rows)
                  for k, (v, g) in enumerate(itertools.groupby(r)))
    assert got == want


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-3, 3)), min_size=1, max_size=25), st.integers(1, 6),
       st.booleans())
def test_top_n_with_ties_matches_definition(spark, values, n, descending):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    present = [v for v in values if v is not None]
    better = (lambda a, b: a > b) if descending else (lambda a, b: a < b)
    want = set()
    for i, v in enumerate(values):
        rank = (1 + sum(1 for w in present if better(w, v))) if v is not None else 1 + len(present)
        if rank <= n:
            want.add((i, rank))
    got = {(r.id, r.rank) for r in top_n_with_ties(df, "v", n, descending=descending).collect()}
    assert got == want


@SETTINGS
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=40),
       st.lists(st.floats(0, 1), min_size=1, max_size=4, unique=True))
def test_exact_quantiles_match_numpy(spark, values, probs):
    df = spark.createDataFrame([(v,) for v in values], "value double")
    got = {r.p: r.value for r in exact_quantiles(df, "value", probs).collect()}
    for p in probs:
        assert np.isclose(got[p], np.percentile(values, p * 100), rtol=1e-9, atol=1e-6)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 50)), min_size=1, max_size=30))
def test_first_per_key_is_the_minimum(spark, pairs):
    df = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(pairs)], "k int, v int, i int")
    got = {r.k: (r.v, r.i) for r in first_per_key(df, ["k"], [F.col("v"), F.col("i")]).collect()}
    want = {}
    for i, (k, v) in enumerate(pairs):
        if k not in want or (v, i) < want[k]:
            want[k] = (v, i)
    assert got == want


def test_loaded_plus_rejected_equals_data_rows(spark, small_dir):
    load = rental_load.load_dump_cached(spark, small_dir)
    summary = rental_load.load_summary(spark, load).agg(
        F.sum(F.col("rows_loaded") + F.col("rows_rejected"))).first()[0]
    status = rentals.run_rental_input_status(spark, small_dir).agg(F.sum("data_rows")).first()[0]
    assert summary == status


line = st.tuples(st.sampled_from(["C-1", "C-2"]), st.sampled_from(["Ann", "Ann ", "Bo"]),
                 st.sampled_from(["Consumer", "Corporate"]), st.integers(1, 20), st.integers(0, 3))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=14))
def test_customer_history_matches_file_by_file_rules(spark, lines):
    # Made-up order lines for the test: customer, name, segment, day of March 2016, file number.
    import datetime as dt
    from decimal import Decimal

    from quarry.plans import retail
    from quarry.session import new_output_dir
    from tests.test_retail import sequential_load

    cols = ("row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, "
            "customer_id string, customer_name string, segment string, country string, city string, "
            "state string, postal_code string, region string, product_id string, category string, "
            "sub_category string, product_name string, sales decimal(18,4), quantity int, "
            "discount decimal(18,4), profit decimal(18,4), source_file string")
    rows = [(i, f"O-{i}", f"3/{day}/2016", f"3/{day}/2016", "Std", cid, name, segment, "US", "Town", "ST", "1",
             "East", "P-1", "Cat", "Sub", "Thing", Decimal("1"), 1, Decimal("0"), Decimal("1"),
             f"orders_2016_q{f}.csv")
            for i, (cid, name, segment, day, f) in enumerate(lines)]
    stage = spark.createDataFrame(rows, cols)
    wh = retail.RetailWarehouse(spark, new_output_dir(spark, "prop-retail"))
    wh.load(stage)
    customers, _, _, _ = sequential_load(stage.toPandas())
    got = {(r.customer_id, r.valid_from): (r.customer_name, r.segment, r.valid_to, r.is_current)
           for r in wh.table("customers").collect()}
    want = {(cid, v["valid_from"]): (v["name"], v["segment"], v["valid_to"], v["valid_to"] is None)
            for cid, versions in customers.items() for v in versions}
    assert got == want
    assert all(isinstance(k[1], dt.date) for k in got)
