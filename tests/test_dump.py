"""Dump parsing on made-up dump lines: escapes, NULLs, widths, empty and split blocks."""

from __future__ import annotations

import pytest

from quarry.plans import rental_load
from quarry.session import new_output_dir
from quarry.sources import dump

# Made-up dump text for the test.
LINES = [
    "-- header comment",
    "SET client_encoding = 'UTF8';",
    "COPY public.category (category_id, name, last_update) FROM stdin;",
    "1\tAction\t2024-01-01 00:00:00+00",
    "2\tTab\\there and back\\\\slash\t2024-01-01 00:00:00+00",
    "3\t\\N\t2024-01-01 00:00:00+00",
    "4\ttoo few",
    "\\.",
    "",
    "COPY public.payment_p2024_12 (payment_id, customer_id, staff_id, rental_id, amount, payment_date) FROM stdin;",
    "\\.",
    "COPY public.payment_p2024_01 (payment_id, customer_id, staff_id, rental_id, amount, payment_date) FROM stdin;",
    "10\t1\t1\t5\t4.99\t2024-01-05 10:00:00+00",
    "11\t2\t1\t6\t0.99\t2024-01-06 10:00:00+00\textra",
    "\\.",
    "COPY public.film (film_id, title, special_features) FROM stdin;",
] + [f"{i}\tFILM {i}\t{{Trailers,\"Deleted Scenes\"}}" for i in range(1, 41)] + ["\\."]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([("d.sql", i + 1, line) for i, line in enumerate(LINES)],
                                 "dump_file string, line_no bigint, line string")


@pytest.mark.parametrize("broadcast_bins", [500_000, 0])
@pytest.mark.parametrize("bin_size", [1 << 16, 4])
def test_parse_blocks(spark, lines, bin_size, broadcast_bins, monkeypatch):
    monkeypatch.setattr(dump, "LINES_PER_BIN", bin_size)
    monkeypatch.setattr(dump, "MAX_BROADCAST_BINS", broadcast_bins)
    load = rental_load.load_dump(spark, lines, new_output_dir(spark, "test-dump"))
    summary = {r.table_name: (r.rows_loaded, r.rows_rejected)
               for r in rental_load.load_summary(spark, load).collect()}
    assert summary == {"category": (3, 1), "payment": (1, 1), "film": (40, 0)}
    cats = {r.category_id: r.name for r in spark.read.parquet(load.tables["category"]).collect()}
    assert cats == {1: "Action", 2: "Tab\there and back\\slash", 3: None}
    films = spark.read.parquet(load.tables["film"]).collect()
    assert len(films) == 40 and films[0].special_features == ["Trailers", "Deleted Scenes"]
    rejects = sorted((r.table_name, r.expected, r.found)
                     for r in rental_load.dump_rejects(spark, load).collect())
    assert rejects == [("category", 3, 2), ("payment_p2024_01", 6, 7)]
    status = rental_load.input_status(spark, lines, load).first()
    assert (status.lines, status.blocks, status.data_rows, status.usable) == (len(LINES), 4, 46, True)


def test_column_order_may_differ_between_files(spark):
    # Made-up dump files for the test: the same table with two column orders.
    first = ["COPY public.category (category_id, name) FROM stdin;", "1\tAction", "\\."]
    second = ["COPY public.category (name, category_id) FROM stdin;", "Drama\t2", "Noir\t3", "\\."]
    rows = [("a.sql", i + 1, line) for i, line in enumerate(first)] + \
           [("b.sql", i + 1, line) for i, line in enumerate(second)]
    lines = spark.createDataFrame(rows, "dump_file string, line_no bigint, line string")
    load = rental_load.load_dump(spark, lines, new_output_dir(spark, "test-dump-layouts"))
    got = {r.category_id: r.name for r in spark.read.parquet(load.tables["category"]).collect()}
    assert got == {1: "Action", 2: "Drama", 3: "Noir"}
