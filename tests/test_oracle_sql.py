"""Every reference SQL statement agrees with its Spark job (rows, in any order)."""

from __future__ import annotations

import importlib
import os

import pytest

from quarry.plans.oracle import oracle_queries
from tests.conftest import data_root
from tests.oracle_compare import duckdb_over, normalized_rows

MODULES = ["rentals", "arrays", "calories", "census", "salaries", "reviews", "rooms", "flights", "retail",
           "availability", "flight_history", "landing", "review_reports"]


def job(name):
    for module in MODULES:
        mod = importlib.import_module(f"quarry.plans.{module}")
        fn = getattr(mod, f"run_{name}", None)
        if fn is not None:
            return fn
    raise KeyError(name)


FOLDERS = ["sf0.001", "odd"]
_CONNECTIONS = {}


def connection(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duckdb_over(folder)
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_reference_sql(spark, name, folder_name):
    folder = f"{data_root()}/{folder_name}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    con = connection(folder)
    df = job(name)(spark, folder)
    sql_rows = con.execute(oracle_queries()[name]).fetchall()
    spark_rows = [tuple(r) for r in df.collect()]
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in con.description]
    assert normalized_rows(spark_rows) == normalized_rows(sql_rows)
