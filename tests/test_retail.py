"""Retail warehouse against a file-by-file Python implementation of the same rules."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.plans import retail
from quarry.session import new_output_dir
from quarry.sources.tables import read_table

PLACE = ["country", "region", "state", "city"]


def _date(text):
    try:
        return dt.datetime.strptime(text.strip(), "%m/%d/%Y").date()
    except (ValueError, AttributeError):
        return None


def sequential_load(stage: pd.DataFrame):
    """Apply every file in name order, one customer and one row at a time."""
    stage = stage.assign(d=stage["order_date"].map(_date))
    customers: dict[str, list[dict]] = {}
    products: dict[str, tuple] = {}
    geography: dict[tuple, set] = {}
    lines: set = set()
    for source in sorted(stage["source_file"].unique()):
        rows = stage[stage["source_file"] == source]
        dated = rows[rows["d"].notna()].sort_values(["d", "row_id"])
        for cid, g in dated.groupby("customer_id", sort=False):
            if cid not in customers:
                e = g.iloc[0]
                customers[cid] = [{"name": e["customer_name"], "segment": e["segment"],
                                   "valid_from": e["d"], "valid_to": None}]
            cur = customers[cid][-1]
            renamed = g[g["customer_name"] != cur["name"]]
            if len(renamed):
                cur["name"] = renamed.iloc[-1]["customer_name"]
            moved = g[g["segment"] != cur["segment"]]
            if len(moved):
                d = moved.iloc[0]
                if d["d"] > cur["valid_from"]:
                    cur["valid_to"] = d["d"] - dt.timedelta(days=1)
                    customers[cid].append({"name": d["customer_name"], "segment": d["segment"],
                                           "valid_from": d["d"], "valid_to": None})
                else:
                    cur["segment"] = d["segment"]
        for pid, g in rows.sort_values("row_id").groupby("product_id", sort=False):
            if pid not in products:
                r = g.iloc[0]
                products[pid] = (r["category"], r["sub_category"], r["product_name"])
        for place, g in dated.groupby(PLACE):
            key = (*place, g["d"].min())
            if key not in geography:
                geography[key] = set(g.loc[g["d"] == g["d"].min(), "postal_code"].dropna())
        lines.update(zip(rows["order_id"], rows["row_id"]))
    return customers, products, geography, lines


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    stage = read_table(spark, small_dir, "retail_stage")
    wh, initial = retail.initial_and_incremental(spark, stage, new_output_dir(spark, "test-retail"))
    return wh, initial, sequential_load(stage.toPandas())


def test_customer_versions_match_sequential_rules(loaded):
    wh, _, (customers, _, _, _) = loaded
    got = {(r.customer_id, r.valid_from): (r.customer_name, r.segment, r.valid_to, r.is_current)
           for r in wh.table("customers").collect()}
    want = {}
    for cid, versions in customers.items():
        for v in versions:
            want[(cid, v["valid_from"])] = (v["name"], v["segment"], v["valid_to"], v["valid_to"] is None)
    assert got == want


def test_one_current_version_and_no_overlaps(loaded):
    wh = loaded[0]
    versions = wh.table("customers")
    assert versions.where("is_current").groupBy("customer_id").count().where("count != 1").count() == 0
    a, b = versions.alias("a"), versions.alias("b")
    overlaps = a.join(b, (F.col("a.customer_id") == F.col("b.customer_id"))
                      & (F.col("a.valid_from") < F.col("b.valid_from"))
                      & (F.col("a.valid_to").isNull() | (F.col("a.valid_to") >= F.col("b.valid_from"))))
    assert overlaps.count() == 0


def test_products_first_description(loaded):
    wh, _, (_, products, _, _) = loaded
    got = {r.product_id: (r.category, r.sub_category, r.product_name) for r in wh.table("products").collect()}
    assert got == products


def test_geography_versions(loaded):
    wh, _, (_, _, geography, _) = loaded
    got = {(r.country, r.region, r.state, r.city, r.valid_from): r.postal_code
           for r in wh.table("geography").collect()}
    assert set(got) == set(geography)
    for key, postal in got.items():
        assert postal in geography[key] if geography[key] else postal is None


def test_fact_lines_once_and_bound_by_order_date(loaded):
    wh, _, (customers, _, _, lines) = loaded
    fact = retail.orders_fact(wh.view()).collect()
    assert {(r.order_id, r.row_id) for r in fact} == lines
    assert len(fact) == len(lines)
    for r in fact:
        match = [v["valid_from"] for v in customers.get(r.customer_id, [])
                 if r.order_date is not None and v["valid_from"] <= r.order_date
                 and (v["valid_to"] is None or r.order_date <= v["valid_to"])]
        assert r.customer_valid_from == (match[0] if match else None)


def test_replaying_a_file_changes_nothing(spark, small_dir):
    stage = read_table(spark, small_dir, "retail_stage")
    wh, _ = retail.initial_and_incremental(spark, stage, new_output_dir(spark, "test-retail-replay"))
    before = wh.table("mart").collect()
    wh.loaded_files.clear()
    last = stage.agg(F.max("source_file")).first()[0]
    wh.load(stage.where(F.col("source_file") == last))
    assert sorted(map(tuple, wh.table("mart").collect()), key=str) == sorted(map(tuple, before), key=str)


def test_incremental_equals_all_at_once(spark, small_dir):
    stage = read_table(spark, small_dir, "retail_stage")
    stepwise = retail.RetailWarehouse(spark, new_output_dir(spark, "test-retail-steps"))
    for (source,) in stage.select("source_file").distinct().orderBy("source_file").collect():
        stepwise.load(stage.where(F.col("source_file") == source))
    at_once = retail.RetailWarehouse(spark, new_output_dir(spark, "test-retail-once"))
    at_once.load(stage)
    assert stepwise.table("mart").exceptAll(at_once.table("mart")).count() == 0
    assert at_once.table("mart").exceptAll(stepwise.table("mart")).count() == 0


def test_segment_sales_follow_versions(loaded):
    wh, _, (customers, _, _, _) = loaded
    mart = wh.table("mart").toPandas()
    want = {}
    for r in mart.itertuples():
        versions = [v for v in customers[r.customer_id] if v["valid_from"] == r.customer_version_from]
        key = (r.order_date.year, versions[0]["segment"])
        want[key] = want.get(key, 0) + 1
    got = {(r.order_year, r.segment): r.lines for r in retail.segment_sales(wh.table("mart")).collect()}
    assert got == want


def test_binding_options(spark, small_dir):
    stage = read_table(spark, small_dir, "retail_stage")
    default = retail.RetailWarehouse(spark, new_output_dir(spark, "test-retail-default"))
    default.load(stage)
    current = retail.RetailWarehouse(spark, new_output_dir(spark, "test-retail-current"), bind="current")
    current.load(stage)
    view = current.view().join(current.table("customers").where("is_current")
                               .select("customer_id", F.col("valid_from").alias("cur")), "customer_id")
    assert view.where(F.col("customer_valid_from") != F.col("cur")).count() == 0
    exclusive = retail.RetailWarehouse(spark, new_output_dir(spark, "test-retail-exclusive"), inclusive_end=False)
    exclusive.load(stage)
    closed_last_days = (default.view().join(default.table("customers").select(
        "customer_id", F.col("valid_from").alias("customer_valid_from"), "valid_to"),
        ["customer_id", "customer_valid_from"]).where(F.col("order_date") == F.col("valid_to")).count())
    assert default.table("mart").count() - exclusive.table("mart").count() == closed_last_days


def test_initial_load_covers_first_file_only(loaded, spark, small_dir):
    _, initial, _ = loaded
    stage = read_table(spark, small_dir, "retail_stage")
    first = stage.agg(F.min("source_file")).first()[0]
    first_rows = stage.where(F.col("source_file") == first).toPandas()
    customers, _, _, lines = sequential_load(first_rows)
    got = {(r.order_id, r.row_id): (r.customer_id, r.customer_version_from) for r in initial.collect()}
    assert set(got) == lines
    for (order_id, row_id), (cid, version_from) in got.items():
        assert version_from in {v["valid_from"] for v in customers[cid]}


def test_lines_dated_before_first_version(spark):
    # Made-up order lines for the test: the second file brings a line dated before
    # the customer's first version.
    cols = ("row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, "
            "customer_id string, customer_name string, segment string, country string, city string, "
            "state string, postal_code string, region string, product_id string, category string, "
            "sub_category string, product_name string, sales decimal(18,4), quantity int, "
            "discount decimal(18,4), profit decimal(18,4), source_file string")
    from decimal import Decimal
    base = ["Standard", "C-1", "Ann", "Consumer", "US", "Town", "ST", "1", "East", "P-1", "Cat", "Sub", "Thing",
            Decimal("1"), 1, Decimal("0"), Decimal("1")]
    rows = [(1, "O-1", "3/10/2016", "3/12/2016", *base, "orders_2016_q1.csv"),
            (2, "O-2", "1/5/2016", "1/7/2016", *base, "orders_2016_q2.csv")]
    stage = spark.createDataFrame(rows, cols)
    wh = retail.RetailWarehouse(spark, new_output_dir(spark, "test-retail-early"))
    wh.load(stage)
    missing = retail.facts_without_version(wh.view(), wh.table("customers")).collect()
    assert [(r.order_id, r.first_valid_from) for r in missing] == [("O-2", dt.date(2016, 3, 10))]
    assert {r.order_id for r in wh.table("mart").collect()} == {"O-1"}


def test_order_files_round_trip_and_fail_fast(spark, small_dir):
    import os
    import tempfile

    from quarry.sources.files import csv_write

    stage = read_table(spark, small_dir, "retail_stage")
    first = stage.agg(F.min("source_file")).first()[0]
    rows = stage.where(F.col("source_file") == first)
    folder = new_output_dir(spark, "test-order-files")
    csv_write(rows.drop("source_file"), folder)
    back = retail.read_order_files(spark, folder).drop("source_file")
    assert back.exceptAll(rows.drop("source_file")).count() == 0
    assert rows.drop("source_file").exceptAll(back).count() == 0

    broken = tempfile.mkdtemp(prefix="quarry-broken-")
    # Made-up malformed order file for the test: a quantity that is not a number.
    with open(os.path.join(broken, "orders_2099_q1.csv"), "w") as fh:
        fh.write(",".join(c.split()[0] for c in retail.ORDER_FILE_SCHEMA.split(", ")) + "\n")
        fh.write("1,O-1,1/1/2099,1/2/2099,Std,C-1,Ann,Consumer,US,Town,ST,1,East,P-1,Cat,Sub,Thing,1.0,many,0,1\n")
    with pytest.raises(Exception):
        retail.read_order_files(spark, broken).collect()


def test_a_reopened_warehouse_continues_and_replays_nothing(spark, small_dir):
    stage = read_table(spark, small_dir, "retail_stage")
    files = sorted(r[0] for r in stage.select("source_file").distinct().collect())[:3]
    root = new_output_dir(spark, "test-retail-reopened")
    for name in files:
        retail.RetailWarehouse(spark, root).load(stage.where(stage.source_file == name))
    once = retail.RetailWarehouse(spark, new_output_dir(spark, "test-retail-all"))
    once.load(stage.where(stage.source_file.isin(files)))
    replayed = retail.RetailWarehouse(spark, root)
    replayed.load(stage.where(stage.source_file == files[0]))
    for name in ("customers", "products", "geography", "fact", "mart"):
        got, want = (sorted(map(str, wh.table(name).collect())) for wh in (replayed, once))
        assert got == want, name


@pytest.fixture
def order_lines(spark, small_dir):
    return retail.typed_stage(read_table(spark, small_dir, "retail_stage"))


def test_new_lines_are_shuffled_with_one_copy_of_their_values(order_lines):
    lines = retail.new_fact_lines(None, order_lines)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "min_by" not in plan
    assert lines.columns == retail.FACT_COLUMNS and lines.count() == order_lines.select(*retail.LINE_KEY).distinct().count()


def test_keys_of_loaded_lines_are_not_broadcast(spark, order_lines, tmp_path):
    retail.new_fact_lines(None, order_lines.where("row_id % 2 = 0")).write.parquet(f"{tmp_path}/fact")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = retail.new_fact_lines(spark.read.parquet(f"{tmp_path}/fact"), order_lines)
        assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()
        assert new.count() == order_lines.where("row_id % 2 = 1").select(*retail.LINE_KEY).distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
