"""Vector search and vector duplicates against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm.nearest import nearest
from quarry.llm.vector_dedup import near_vectors, searched_by

SCHEMA = "vec_id long, embedding array<float>, id string, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors, near and exact copies of some, and unusable ones."""
    rng = np.random.default_rng(3)
    own = rng.normal(size=(600, 16)).astype(np.float32)
    near = own[:40] + rng.normal(size=(40, 16)).astype(np.float32) * 0.15
    rows = np.vstack([own, near, np.repeat(own[:1], 30, axis=0), 2 * own[5:6]]).tolist()
    rows += [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0] * 3]
    return spark.createDataFrame([(k, v, "x", 0) for k, v in enumerate(rows)], SCHEMA).repartition(3)


def usable(table):
    rows = sorted((r.vec_id, r.embedding) for r in table.collect()
                  if r.embedding and len(r.embedding) == 16 and None not in r.embedding
                  and np.isfinite(r.embedding).all() and any(r.embedding))
    return np.array([k for k, _ in rows]), np.array([v for _, v in rows], np.float64)


def test_nearest_finds_most_of_the_true_neighbours(spark, vectors):
    ids, values = usable(vectors)
    found = {}
    for r in sorted(nearest(vectors, vectors.filter("vec_id % 5 = 0"), count=10).collect(), key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for k in np.flatnonzero(ids % 5 == 0):
        score = (values * values[k]).sum(axis=1)
        score[k] = -np.inf
        best = np.lexsort((ids, -score))[:10]
        got = found[ids[k]]
        assert len(got) == 10 and got == sorted(got, key=lambda g: (-g[1], g[0]))
        hits += len({g[0] for g in got} & set(ids[best]))
    assert hits >= 0.9 * 10 * (ids % 5 == 0).sum() and len(found) == (ids % 5 == 0).sum()
    assert nearest(vectors.limit(0), vectors.limit(0)).count() == 0
    few = vectors.filter("vec_id in (1, 2, 3)")
    assert nearest(few, few).count() == 6


def test_queries_in_small_lists_find_enough_neighbours(spark, monkeypatch):
    monkeypatch.setattr("quarry.llm.nearest.LIST_SIZE", 4)
    rng = np.random.default_rng(8)
    groups = np.repeat(rng.normal(size=(50, 16)), 4, axis=0) + rng.normal(size=(200, 16)) * 0.01
    table = spark.createDataFrame(list(enumerate(groups.tolist())), "vec_id long, embedding array<double>")
    found = {r.query_id: r["count"] for r in nearest(table, table).groupBy("query_id").count().collect()}
    assert found == dict.fromkeys(range(200), 20)


def test_nearest_misses_none_where_vectors_have_no_clusters(spark):
    rng = np.random.default_rng(21)
    values = rng.normal(size=(6000, 24)) * rng.uniform(0.2, 3, size=(6000, 1))
    table = spark.createDataFrame(list(enumerate(values.tolist())), "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(table, table.filter("vec_id % 50 = 0")).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for k in range(0, 6000, 50):
        score = values @ values[k]
        score[k] = -np.inf
        assert found[k] == np.argsort(-score, kind="stable")[:20].tolist()


def test_links_equal_all_pairs(vectors):
    ids, values = usable(vectors)
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = ids.copy()
    while True:
        new = np.array([group[row].min() for row in linked])
        if (new == group).all():
            break
        group = new
    want = {k: (int(n) - 1, int(g)) for k, n, g in zip(ids.tolist(), linked.sum(axis=1), group, strict=True)}
    got = {r.id: (r.n_links, r.component_id) for r in near_vectors(vectors).collect()}
    assert got == {r.vec_id: want.get(r.vec_id, (0, r.vec_id)) for r in vectors.select("vec_id").collect()}
    assert near_vectors(vectors.limit(0)).count() == 0


def test_each_pair_of_blocks_is_searched_once():
    for count in (1, 2, 5, 8):
        own, other = np.meshgrid(np.arange(count), np.arange(count), indexing="ij")
        searched = searched_by(own, other, count)
        assert searched.diagonal().all() and (searched ^ searched.T)[own != other].all()
        assert np.ptp(searched.sum(axis=0)) <= 1


def test_links_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("quarry.llm.vector_dedup.large_blocks", lambda total, components: 300)
    rng = np.random.default_rng(4)
    values = np.repeat(rng.normal(size=(500, 16)), 4, axis=0) + rng.normal(size=(2000, 16)) * 0.2
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    table = spark.createDataFrame(list(enumerate(values.tolist())), "vec_id long, embedding array<double>")
    found = {r.id: r.n_links for r in near_vectors(table).collect()}
    assert found == dict(enumerate(((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()))


def test_mixed_lengths_and_repeated_ids(spark):
    rows = [(k, [1.0, k / 10]) for k in range(8)] + [(k, [1.0, 2.0, 3.0]) for k in range(20, 25)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(table, table.filter("vec_id in (3, 20, 21)")).collect()
    assert {r.query_id for r in found} == {3} and len(found) == 7
    repeated = spark.createDataFrame([(1, [1.0, 0.0])] * 3 + [(2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert sorted(r.id for r in near_vectors(repeated).collect()) == [1, 1, 1, 2]
