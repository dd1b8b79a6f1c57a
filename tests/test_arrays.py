"""Array operators: worked examples and brute-force checks over the array tables."""

from __future__ import annotations

import math

import numpy as np

from quarry.plans import arrays
from quarry.sources.tables import read_table

SCHEMA = "array_id bigint, row_idx int, vals array<bigint>"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_rows_not_constant_example(spark):
    df = frame(spark, [(1, 0, [2, 2, 3]), (1, 1, [3, 3, 3])])
    assert [r.row_idx for r in arrays.rows_not_constant(df).collect()] == [0]


def test_diagonal_product_example(spark):
    df = frame(spark, [(1, 0, [1, 0, 1]), (1, 1, [2, 0, 2]), (1, 2, [3, 0, 3]), (1, 3, [4, 4, 4]),
                       (2, 0, [0, 1]), (2, 1, [1, 0])])
    got = {r.array_id: r.product for r in arrays.diagonal_product(df).collect()}
    assert got == {1: 3.0, 2: 1.0}


def test_same_multiset_example(spark):
    df = frame(spark, [(1, 0, [1, 2, 2, 4]), (1, 1, [4, 2, 1, 2]), (1, 2, [4, 2, 1, 1])])
    got = {r.row_idx: r.same for r in arrays.same_multiset(df).collect()}
    assert got == {0: True, 1: False}


def test_max_after_zero_example(spark):
    df = frame(spark, [(1, 0, [6, 2, 0, 3, 0, 0, 5, 7, 0]), (2, 0, [1, 2, 0]), (3, 0, [])])
    got = {r.array_id: r.value for r in arrays.max_after_zero(df).collect()}
    assert got == {1: 5, 2: None, 3: None}


def test_runs_and_frequencies_examples(spark):
    df = frame(spark, [(1, 0, [2, 2, 2, 3, 3, 3, 5]), (2, 0, [2, 2, 3, 2])])
    runs = sorted((r.array_id, r.run_no, r.value, r.length) for r in arrays.equal_runs(df).collect())
    assert runs == [(1, 1, 2, 3), (1, 2, 3, 3), (1, 3, 5, 1), (2, 1, 2, 2), (2, 2, 3, 1), (2, 3, 2, 1)]
    freq = sorted((r.array_id, r.value, r.frequency) for r in arrays.value_frequencies(df).collect())
    assert freq == [(1, 2, 3), (1, 3, 3), (1, 5, 1), (2, 2, 3), (2, 3, 1)]


def test_negate_and_replace_max(spark):
    df = frame(spark, [(1, 0, [1, 4, 8, 9, 9, 3, 5]), (2, 0, [1]), (2, 1, [2])])
    neg = arrays.negate_between(df).collect()
    assert [(r.array_id, r.vals) for r in neg] == [(1, [1, -4, 8, 9, 9, 3, -5])]
    rep = arrays.replace_max(df).collect()
    assert [(r.array_id, r.vals) for r in rep] == [(1, [1, 4, 8, 0, 0, 3, 5])]


def test_cartesian_pairs_vectors_in_id_order(spark):
    df = frame(spark, [(5, 0, [1, 2]), (7, 0, [3]), (9, 0, [4, 4]), (11, 0, [8, 9]), (13, 0, [6]),
                       (20, 0, [1]), (20, 1, [2])])
    got = sorted(tuple(r) for r in arrays.cartesian_product(df).collect())
    assert got == [(5, 1, 1, 1, 3), (5, 2, 1, 2, 3), (9, 1, 1, 4, 8), (9, 1, 2, 4, 9),
                   (9, 2, 1, 4, 8), (9, 2, 2, 4, 9)]


def test_overlap_any_and_each(spark):
    df = frame(spark, [(1, 0, [2, 9]), (1, 1, [0, 2]), (1, 2, [1, 3]), (2, 0, [2, 5])])
    anyrows = {(r.array_id, r.row_idx) for r in arrays.rows_overlapping(df).collect()}
    assert anyrows == {(1, 0), (1, 1)}
    each = {(r.array_id, r.row_idx) for r in arrays.rows_overlapping(df, each=True).collect()}
    assert each == {(1, 1)}


def test_run_lengths_sum_to_series_length(spark, small_dir):
    df = read_table(spark, small_dir, "int_arrays")
    sizes = {(r.array_id, r.row_idx): len(r.vals) for r in df.collect()}
    totals = {}
    for r in arrays.equal_runs(df).collect():
        totals[(r.array_id, r.row_idx)] = totals.get((r.array_id, r.row_idx), 0) + r.length
    assert totals == {k: v for k, v in sizes.items() if v > 0}


def test_pairwise_distance_matches_numpy(spark, small_dir):
    points = read_table(spark, small_dir, "point_sets")
    rows = points.collect()
    want = {}
    for x in rows:
        for y in rows:
            if x.side == "x" and y.side == "y" and x.batch_id == y.batch_id and len(x.coords) == len(y.coords):
                want[(x.point_id, y.point_id)] = float(np.linalg.norm(np.array(x.coords) - np.array(y.coords)))
    got = {(r.x_id, r.y_id): r.distance for r in arrays.pairwise_distance(points).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-12) for k in want)
