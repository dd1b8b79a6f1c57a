"""Nearest neighbours by largest inner product, from posting lists.

Vectors are grouped around centres; one near the border of several clusters
stands in the lists of all of them.  A query finds the nearest centres by
walking a graph in which each centre knows its neighbours, and searches the
lists whose centre is not much farther than the nearest one.  Where data has no
clusters, many centres are about as near, so more lists are searched.  Where
these lists are too small, the next nearest are searched as well.

What a query found so far tells how good a vector must be to belong to its
nearest.  Every list whose distance from its centre leaves room for such a
vector is then searched too, so none is missed, whatever the data looks like.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.vectors import (BLOCK_SIZE, LIST_SIZE, MOST_LISTS, Blocks, by_block, clean_vectors, deal_out, large_blocks,
                                list_sizes, pack, place_centres, sample_vectors, squared_distances, top_rows, unpack, usual_size)
from quarry.llm.workers import ship_code
from quarry.session import new_output_dir
from quarry.sources.tables import materialize, read_table

NEIGHBOURS = 20
#: A vector joins lists whose centre is at most so many times as far as its nearest, up to so many lists.
BORDER_RATIO, COPIES = 1.05, 3
#: A query searches lists whose centre is at most so many times as far as its nearest.
SEARCH_RATIO = 1.15
DEGREE = 24
#: What an inner product may be off by, as a part of the product of both lengths.
ROUNDING = 1e-9


def lifted(values: np.ndarray, longest: float) -> np.ndarray:
    """Add a component that makes all vectors equally long, so the nearest has the largest inner product."""
    rest = np.sqrt(np.maximum(longest**2 - (values * values).sum(axis=1), 0))
    return np.hstack([values, rest[:, None]])


def centre_graph(centres: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """Each centre's nearest centres, and the next centre in order so that every one can be reached."""
    order = np.argsort(squared_distances(centres, centres), axis=1, kind="stable")
    following = (np.arange(len(centres)) + 1) % len(centres)
    return np.hstack([order[:, :degree + 1], following[:, None]])


def near_centres(queries: np.ndarray, centres: np.ndarray, graph: np.ndarray, ratio: float) -> np.ndarray:
    """Walk the graph from a few entries: which centres are within ``ratio`` of the nearest one, per query."""
    found = np.full((len(queries), len(centres)), np.inf)
    done = np.zeros(found.shape, bool)
    entries = np.unique(np.linspace(0, len(centres) - 1, 16).astype(int))
    found[:, entries] = squared_distances(queries, centres[entries])
    while True:
        near = found <= ratio**2 * found.min(axis=1, keepdims=True)
        row, centre = np.nonzero(near & ~done)
        if not len(row):
            return near
        done[row, centre] = True
        reached = np.unique((row[:, None] * len(centres) + graph[centre]).ravel())
        row, centre = np.divmod(reached, len(centres))
        new = np.isinf(found[row, centre])
        row, centre = row[new], centre[new]
        found[row, centre] = ((queries[row] - centres[centre])**2).sum(axis=1)


def add_lists(near: np.ndarray, queries: np.ndarray, centres: np.ndarray, sizes: np.ndarray, least: int) -> None:
    """Add the next nearest lists to ``near`` until those of every query hold ``least`` vectors, or all there are."""
    short = np.flatnonzero(near @ sizes < least)
    order = squared_distances(queries[short], centres).argsort(axis=1, kind="stable")
    row, place = np.nonzero(np.cumsum(sizes[order], axis=1) - sizes[order] < least)
    near[short[row], order[row, place]] = True


def _best(members: np.ndarray, ids: np.ndarray, allowed: np.ndarray, scores: np.ndarray, query: np.ndarray, own: int,
          count: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``count`` allowed members for one query, with scores that are equal for equal vectors."""
    place = np.flatnonzero(allowed & (ids != own))
    if len(place) > count:
        # A vector can stand in several lists of a block, hence the larger cut; rounding must not split ties.
        kept = min(count * COPIES, len(place))
        least = np.partition(scores[place], len(place) - kept)[len(place) - kept]
        place = place[scores[place] >= least - 1e-9 * max(1.0, abs(least))]
    place = place[np.unique(ids[place], return_index=True)[1]]
    exact = (members[place] * query).sum(axis=1)
    order = np.lexsort((ids[place], -exact))[:count]
    return ids[place][order], exact[order]


def nearest(table: DataFrame, queries: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
            count: int = NEIGHBOURS, search_ratio: float = SEARCH_RATIO) -> DataFrame:
    """The ``count`` vectors of ``table`` with the largest inner product for each vector of ``queries``.

    Returns ``query_id, rank, vec_id, score``.  A query does not find its own id;
    ties go to the smaller id.  Unusable vectors (see ``clean_vectors``) take no part.
    """
    spark = table.sparkSession
    ship_code(spark)
    size = usual_size(table, id_column, vector)
    points = materialize(clean_vectors(table, id_column, vector, size=size), new_output_dir(spark, "vectors"))
    wanted = clean_vectors(queries, id_column, vector, size=size)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.linalg.norm(unpack(batch.column(0)), axis=1))], ["length"])

    total, longest = points.select("v").mapInArrow(lengths, "length double").agg(F.count("*"), F.max("length")).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    centres = place_centres(lifted(sample_vectors(points), longest), int(np.clip(total // LIST_SIZE, 1, MOST_LISTS)))
    index = spark.sparkContext.broadcast((centres, centre_graph(centres)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, _ = index.value
        for batch in batches:
            values = unpack(batch.column("v"))
            distance = squared_distances(lifted(values, longest), own)
            near = distance <= BORDER_RATIO**2 * distance.min(axis=1, keepdims=True)
            near &= distance.argsort(axis=1, kind="stable").argsort(axis=1, kind="stable") < COPIES
            row, place = np.nonzero(near)
            far = np.linalg.norm(values[row] - own[place, :-1], axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.take(pa.array(row)).columns, pa.array(place), pa.array(place == distance.argmin(axis=1)[row]),
                 pa.array(far)], ["id", "v", "list", "home", "far"])

    posted = materialize(points.mapInArrow(assign, "id long, v binary, list long, home boolean, far double"),
                         new_output_dir(spark, "posting-lists"))
    blocks = Blocks(list_sizes(posted, len(centres)), BLOCK_SIZE)
    # Every id counts once, in one of its lists.
    own_sizes = list_sizes(posted.groupBy("id").agg(F.min("list").alias("list")), len(centres))
    schema = "block long, search boolean, id long, v binary, lists binary"

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("list").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks.of_members(lists, batch.column("id").to_numpy())), pa.array(np.zeros(len(lists), bool)),
                 batch.column("id"), batch.column("v"), pack(lists[:, None])], ["block", "search", "id", "v", "lists"])

    def searches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, graph = index.value
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                values = unpack(part.column("v"))
                # A query's lift is 0, and its length does not change which vector is best.
                values = values * longest / np.linalg.norm(values, axis=1, keepdims=True)
                values = np.hstack([values, np.zeros((len(values), 1))])
                near = near_centres(values, own, graph, search_ratio)
                # One more than asked for, as a query does not find itself.
                add_lists(near, values, own, own_sizes, count + 1)
                row, block = blocks.of_searches(near)
                rows = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block), pa.array(np.ones(len(row), bool)), rows.column("id"), rows.column("v"),
                     pack(np.packbits(near, axis=1)).take(pa.array(row))], ["block", "search", "id", "v", "lists"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, asked in by_block(batches):
            values, ids = unpack(held["v"].combine_chunks()), held["id"].to_numpy()
            lists = unpack(held["lists"].combine_chunks(), np.int64)[:, 0]
            for first in range(0, len(asked), 256):
                part = asked.slice(first, 256).combine_chunks()
                queries_, own = unpack(part["v"].combine_chunks()), part["id"].to_numpy()
                near = np.unpackbits(unpack(part["lists"].combine_chunks(), np.uint8), axis=1).astype(bool)
                scores = queries_ @ values.T
                found = [_best(values, ids, near[k, lists], scores[k], queries_[k], own[k], count) for k in range(len(own))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own, [len(f[0]) for f in found])), pa.array(np.concatenate([f[0] for f in found])),
                     pa.array(np.concatenate([f[1] for f in found]))], ["query_id", "vec_id", "score"])

    dealt = deal_out(posted.select("id", "v", "list").mapInArrow(members, schema), wanted.mapInArrow(searches, schema), blocks)
    likely = top_rows(dealt.mapInArrow(search, "query_id long, vec_id long, score double"), count)
    found = likely.groupBy("query_id").agg(F.min("score").alias("score"), F.count("*").alias("found"))
    least = found.select(F.col("query_id").alias("id"), F.when(F.col("found") >= count, F.col("score")).alias("least"))
    return top_rows(_all_as_good(posted.filter("home"), wanted.join(least, "id", "left"), centres[:, :-1], longest, count), count)


def _all_as_good(posted: DataFrame, wanted: DataFrame, centres: np.ndarray, longest: float, count: int) -> DataFrame:
    """Vectors with an inner product of at least ``least`` (null: any) for each query; of each block the ``count`` best.

    ``posted`` holds each vector once, with its ``list`` and how ``far`` it is from the centre of that list.
    """
    sizes, far = np.zeros(len(centres), np.int64), np.zeros(len(centres))
    for row in posted.groupBy("list").agg(F.count("*").alias("size"), F.max("far").alias("far")).collect():
        sizes[row["list"]], far[row["list"]] = row["size"], row["far"]
    blocks = Blocks(sizes, large_blocks(int(sizes.sum()), centres.shape[1]))
    index = posted.sparkSession.sparkContext.broadcast(centres)
    schema, names = "block long, search boolean, id long, v binary, least double", ["block", "search", "id", "v", "least"]

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = blocks.of_members(batch.column("list").to_numpy(), batch.column("id").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(np.zeros(len(block), bool)), batch.column("id"),
                                              batch.column("v"), pa.nulls(len(block), pa.float64())], names)

    def searches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = unpack(batch.column("v"))
            length = np.linalg.norm(values, axis=1, keepdims=True)
            # Rounding must not hide a vector that is just as good.
            least = batch.column("least").fill_null(-np.inf).to_numpy()[:, None] - ROUNDING * length * longest
            row, block = blocks.of_searches((values @ index.value.T + length * far >= least) & (sizes > 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(block), pa.array(np.ones(len(row), bool)), batch.column("id").take(pa.array(row)),
                 batch.column("v").take(pa.array(row)), pa.array(least[row, 0])], names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, asked in by_block(batches):
            values, ids = unpack(held["v"].combine_chunks()), held["id"].to_numpy()
            queries, own, least = unpack(asked["v"].combine_chunks()), asked["id"].to_numpy(), asked["least"].to_numpy()
            step = max(1, (1 << 21) // len(ids))
            for first in range(0, len(own), step):
                scores = queries[first:first + step] @ values.T
                good = scores >= least[first:first + step, None]
                asking = np.flatnonzero(good.any(axis=1))
                if not len(asking):
                    continue
                found = [_best(values, ids, good[k], scores[k], queries[first + k], own[first + k], count) for k in asking]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own[first + asking], [len(f[0]) for f in found])),
                     pa.array(np.concatenate([f[0] for f in found])), pa.array(np.concatenate([f[1] for f in found]))],
                    ["query_id", "vec_id", "score"])

    dealt = deal_out(posted.select("id", "v", "list").mapInArrow(members, schema),
                     wanted.select("id", "v", "least").mapInArrow(searches, schema), blocks)
    return dealt.mapInArrow(search, "query_id long, vec_id long, score double")


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    table = read_table(spark, folder, "embeddings")
    return nearest(table, table.filter("vec_id % 20 = 0"))
