"""Raw files give back every value, and a warehouse on disk is continued file by file."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.operators.columns import copies_that_differ
from quarry.plans import landing, retail, reviews, rooms
from quarry.plans.rental_load import load_dump
from quarry.sources.tables import read_table

#: Made up to be hard on CSV and JSON.
ODD = [None, "", " ", "a ", '"', '""', 'say "hi", twice', "line\nbreak", "cr\rlf\r\nend", "\u0001", "\\", '\\"', ",", "é🙂 中", "null", "NA", "'x'", "\t"]


@pytest.fixture(scope="module")
def given(spark, small_dir):
    tables = {name: read_table(spark, small_dir, name) for name in landing.RAW_TABLES}
    stage = tables["retail_stage"].limit(3)
    odd = spark.createDataFrame([(v,) for v in ODD], "odd string")
    tables["retail_stage"] = tables["retail_stage"].unionByName(stage.crossJoin(odd).withColumn("product_name", F.col("odd")).withColumn(
        "postal_code", F.col("odd")).withColumn("source_file", F.lit("007")).drop("odd"))
    tables["app_reviews"] = odd.select(*[
        (F.col("odd") if kind == "STRING" else F.lit(None)).cast(kind).alias(name)
        for name, kind in (c.split() for c in reviews.REVIEW_SCHEMA.split(", "))]).where("odd IS NOT NULL")
    tables["rooms"] = odd.select(*[
        (F.col("odd") if kind == "STRING" else F.lit(1)).cast(kind).alias(name)
        for name, kind in (c.split() for c in rooms.ROOM_SCHEMA.split(", "))])
    return tables


def test_landed_tables_equal_their_source(spark, given, tmp_path):
    landing.write_raw_files(given, str(tmp_path / "raw"))
    landed = landing.land(spark, str(tmp_path / "raw"), str(tmp_path / "tables"))
    for name, table in given.items():
        assert not copies_that_differ(table, landed[name].select(*table.columns)).collect(), name
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in landing.profile(landed).collect()}
    values = [v for v in ODD if v is not None]
    assert found["rooms", "name"] == (len(ODD), 1, len(values), max(map(len, values)))
    assert found["app_reviews", "score"] == (len(values), len(values), 0, None)
    assert ("rooms", "rec_no") not in found
    assert load_dump(spark, landed["rental_dump"], str(tmp_path / "rental")).tables  # the dump's load starts from here


def order(row_id: int, date: str, file: str, customer: str = "C1", segment: str = "Home", place: str = "A") -> tuple:
    return (row_id, f"O{row_id}", date, date, "Mail", customer, customer, segment, "US", place, "S", None, "R", f"P{row_id % 2}",
            "Cat", "Sub", "Thing", Decimal("1.5"), 1, Decimal(0), None, file)


def test_warehouse_continues_and_replays_change_nothing(spark, tmp_path, monkeypatch):
    rows = [order(1, "1/5/2014", "a"), order(1, "1/5/2014", "a"), order(2, "1/6/2014", "b", segment="Work"),
            order(3, "1/7/2014", "b", "C2", place="B"), order(1, "1/5/2014", "c"), order(5, "1/8/2014", "c")]
    stage = spark.createDataFrame(rows, retail.ORDER_FILE_SCHEMA + ", source_file STRING")
    files, root = str(tmp_path / "files"), str(tmp_path / "warehouse")
    retail.write_order_files(stage, files)
    orders = retail.read_order_files(spark, files)
    retail.RetailWarehouse(spark, root).load(orders.where("source_file = 'a'"))

    def stop(*_):
        raise OSError("stopped midway")

    with monkeypatch.context() as patched:
        patched.setattr(retail, "replace_documents", stop)
        with pytest.raises(OSError):
            retail.RetailWarehouse(spark, root).load(orders.where("source_file = 'b'"))
    log = retail.update_warehouse(spark, root, files).orderBy("source_file")
    want = [("a", 2, 1, 0, 1, 1, 1, 1), ("b", 2, 1, 1, 1, 2, 2, 3), ("c", 2, 0, 0, 0, 0, 1, 4)]
    assert [tuple(r) for r in log.collect()] == want
    tables = ("customers", "products", "geography", "fact", "mart")
    before = retail.RetailWarehouse(spark, root)
    assert [tuple(r) for r in retail.update_warehouse(spark, root, files).orderBy("source_file").collect()] == want
    at_once = retail.RetailWarehouse(spark, str(tmp_path / "at-once"))
    at_once.load(orders)
    for name in tables:
        assert before.paths[name] == retail.RetailWarehouse(spark, root).paths[name]
        assert not copies_that_differ(at_once.table(name), before.table(name)).collect(), name
    assert before.table("customers").count() == sum(row[2] + row[3] for row in want)


def test_dashboard_subtotals_and_change(spark):
    rows = [("O1", "2015-01-01", "R1", "A", "10", "1"), ("O1", "2015-01-01", "R1", "B", "30", None), ("O2", "2016-02-01", "R1", "A", "15", "3"),
            ("O3", "2018-02-01", "R2", "A", "0", "1")]
    mart = spark.createDataFrame(rows, "order_id string, d string, region string, category string, s string, p string").selectExpr(
        "order_id", "date(d) order_date", "region", "category", "cast(s as decimal(18,4)) sales", "cast(p as decimal(18,4)) profit")
    found = {tuple(r)[:3]: tuple(r)[3:5] + (r.margin, r.sales_change) for r in retail.sales_dashboard(mart).collect()}
    assert len(found) == 6 + 4 + 4
    assert found[2015, None, None] == (1, 2, 1 / 40, None)
    assert found[2016, "R1", "A"] == (1, 1, .2, .5)
    assert found[2016, "R1", None] == (1, 1, .2, -25 / 40)
    assert found[2018, None, "A"] == (1, 1, None, None)


def test_reconciliation_lists_repeats_and_later_versions(spark):
    stage = spark.createDataFrame([order(1, "1/5/2014", "a"), order(1, "01/05/2014", "b"), order(2, "1/6/2014", "a")],
                                  retail.ORDER_FILE_SCHEMA + ", source_file STRING")
    fact = retail.new_fact_lines(None, retail.typed_stage(stage))
    assert [(r.row_id, r.stage_copies, r.fact_copies) for r in retail.stage_reconciliation(stage, fact).collect()] == [(1, 2, 1)]
