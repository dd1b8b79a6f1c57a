"""Generic operators on small tables built by the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.operators import columns
from quarry.operators.relational import (first_per_key, numbered_top_k, rank_at_most, rows_at_group_max,
                                         top_n_with_ties)
from quarry.operators.ordering import global_row_number
from quarry.operators.warehouse import assign_keys, insert_if_absent, merge_insert_only
from quarry.sources import files


def test_rank_with_ties_and_top_k(spark):
    df = spark.createDataFrame([(1, 9), (2, 7), (3, 7), (4, 7), (5, 5)], "id int, n int")
    ranked = top_n_with_ties(df, "n", 3)
    assert sorted((r.id, r.rank) for r in ranked.collect()) == [(1, 1), (2, 2), (3, 2), (4, 2)]
    per_group = rank_at_most(df.withColumn("g", F.col("id") % 2), [F.col("n").desc()], 1, partition_by=["g"])
    assert sorted(r.id for r in per_group.collect()) == [1, 2, 4]
    top = numbered_top_k(df, [F.col("n").desc(), F.col("id")], 3)
    assert [(r.rank, r.id) for r in top.orderBy("rank").collect()] == [(1, 1), (2, 2), (3, 3)]


def test_group_max_and_first_per_key(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("a", 3, "z"), ("b", 2, "w")],
                               "g string, v int, t string")
    assert sorted(r.t for r in rows_at_group_max(df, ["g"], "v").collect()) == ["w", "y", "z"]
    first = {r.g: r.t for r in first_per_key(df, ["g"], [F.col("v"), F.col("t")]).collect()}
    assert first == {"a": "x", "b": "w"}


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7919 % 1000).alias("v")).repartition(5)
    rows = global_row_number(df, [F.col("v")], "n").collect()
    assert sorted((r.n, r.v) for r in rows) == [(i + 1, i) for i in range(1000)]


def test_surrogate_keys_continue(spark):
    existing = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, name string")
    incoming = spark.createDataFrame([("c", 2), ("b", 1), ("d", 1), ("c", 3)], "name string, pos int")
    new = insert_if_absent(existing, incoming, ["name"], [F.col("pos")])
    keyed = assign_keys(new, existing, "k", [F.col("pos"), F.col("name")])
    assert {r.name: r.k for r in keyed.collect()} == {"d": 3, "c": 4}


def test_merge_insert_only_keeps_duplicates(spark):
    target = spark.createDataFrame([(1,)], "id int")
    source = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id int")
    assert merge_insert_only(target, source, ["id"]).count() == 3


def test_lookup_unique(spark):
    facts = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    got = {r.k: r.v for r in columns.lookup_unique(facts, dim, ["k"], "v").collect()}
    assert got == {1: "a", 2: "b", 3: None}
    bad = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    with pytest.raises(Exception):
        columns.lookup_unique(facts, bad, ["k"], "v").collect()


def test_update_defaults_groups(spark):
    df = spark.createDataFrame([(1, "x", dt.datetime(2020, 1, 1)), (2, None, dt.datetime(2020, 1, 1))],
                               "id int, s string, last_update timestamp")
    now = F.lit(dt.datetime(2024, 5, 5))
    updated = columns.update_where(df, F.col("id") == 2, {"s": "new"}, now=now)
    got = {r.id: (r.s, r.last_update) for r in updated.collect()}
    assert got == {1: ("x", dt.datetime(2020, 1, 1)), 2: ("new", dt.datetime(2024, 5, 5))}
    with_defaults = columns.apply_defaults(df, {"s": "dflt", "active": True})
    assert [r.s for r in with_defaults.orderBy("id").collect()] == ["x", None]
    assert all(r.active for r in with_defaults.collect())
    ages = spark.createDataFrame([("a", 30), ("a", 50), ("b", 20)], "g string, age int")
    assert [r.g for r in columns.filter_groups(ages, ["g"], F.avg("age") <= 35).collect()] == ["b"]
    seen = {(r.g, r.age): r.first_seen for r in columns.first_seen(ages, ["g"], "age").collect()}
    assert seen[("a", 50)] == 30
    counts = {r.g: r["count"] for r in columns.value_counts(ages, "g", ["a", "b", "c"]).collect()}
    assert counts == {"a": 2, "b": 1, "c": 0}
    assert columns.ensure_row_id(ages).select("row_id").distinct().count() == 3


def test_input_status_and_encoded_csv(spark):
    folder = tempfile.mkdtemp(prefix="quarry-files-")
    assert files.input_status(spark, f"{folder}/absent.csv") == "missing"
    header_only = os.path.join(folder, "header.csv")
    with open(header_only, "w") as fh:
        fh.write("a,b\n")
    assert files.input_status(spark, header_only) == "empty"
    empty = os.path.join(folder, "zero.csv")
    open(empty, "w").close()
    assert files.input_status(spark, empty) == "empty"
    # Made-up Cyrillic rows in a legacy charset, with a doubled quote and an embedded newline.
    text = 'id,name\n1,"Иван ""Ваня"" Петров"\n2,"две\nстроки"\n'
    path = os.path.join(folder, "cp1251.csv")
    with open(path, "wb") as fh:
        fh.write(text.encode("cp1251"))
    rows = files.csv_encoded(spark, path, "id int, name string").orderBy("id").collect()
    assert [r.name for r in rows] == ['Иван "Ваня" Петров', "две\nстроки"]
    assert files.input_status(spark, path) == "ready"


def test_json_and_xml_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="quarry-export-")
    df = spark.createDataFrame([(1, None, dt.date(2024, 1, 2)), (2, "b", None)],
                               "id int, name string, day date")
    paths = files.export_reports({"r": df}, "json", folder)
    back = spark.read.schema(df.schema).json(paths["r"])
    assert sorted(back.collect()) == sorted(df.collect())
    paths = files.export_reports({"r": df}, "xml", f"{folder}/xml")
    back = files.xml_records(spark, paths["r"], df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(ValueError):
        files.export_reports({"r": df}, "yaml", folder)
    root = f"{folder}/collection"
    files.replace_documents(df, root)
    files.replace_documents(df.where("id = 1"), root)
    assert [r.id for r in files.read_documents(spark, root, df.schema).collect()] == [1]
    assert len(files.collection_versions(spark, root)) == 2


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("n", [1, 2, 3, 5, 8])
def test_top_n_with_ties_equals_window_rank(spark, n, descending):
    from pyspark.sql.window import Window

    rows = [(i, v) for i, v in enumerate([4, 4, 4, 2, 9, None, 2, 7, 7, None, 1])]
    df = spark.createDataFrame(rows, "id int, v int")
    order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
    want = {(r.id, r.rank) for r in df.withColumn("rank", F.rank().over(Window.orderBy(order)))
            .where(F.col("rank") <= n).collect()}
    got = {(r.id, r.rank) for r in top_n_with_ties(df, "v", n, descending=descending).collect()}
    assert got == want


def test_text_lines_number_every_line_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="quarry-text-")
    # Made-up text files for the test, large enough to be read in several splits.
    expected = {}
    for name, count in [("a.sql", 3000), ("b.sql", 1700)]:
        lines = [f"{name} line {i} " + "x" * (i % 50) for i in range(1, count + 1)]
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
        expected.update({(name, i + 1): line for i, line in enumerate(lines)})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = {(r.dump_file, r.line_no): r.line for r in files.text_lines(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected


def test_materialize_and_empty_copy(spark):
    from quarry.session import new_output_dir
    from quarry.sources import tables

    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    root = new_output_dir(spark, "test-materialize")
    assert tables.materialize(df, f"{root}/stored").count() == 2
    empty = tables.empty_like(df, f"{root}/view")
    assert empty.count() == 0 and empty.schema == df.schema
    with pytest.raises(Exception):
        tables.materialize(df, f"{root}/stored")


def test_job_registry_and_command_line(spark, small_dir):
    from quarry import jobs
    from quarry.session import new_output_dir

    registry = jobs.registry()
    assert {"top_revenue_category", "retail_sales_mart", "clean_reviews"} <= set(registry)
    out = new_output_dir(spark, "test-cli")
    jobs.main(["count_by_sex", small_dir, out])
    assert spark.read.parquet(out).count() == 2
