"""Near-duplicate vectors by cosine, with product-quantised inverted lists.

Every vector stands in the list of its nearest centre as a short code of its
offset from the centre.  A vector looks into each list that could hold a near
duplicate, which the distance to the border between two centres tells, and
estimates its distances to the coded vectors there by one matrix product of
32-bit numbers.  An estimate is off by at most the coding error, which is stored,
so no near duplicate is passed over.  The rest is compared exactly.  Of two
vectors only one looks for the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.vectors import (LIST_SIZE, MOST_LISTS, Blocks, by_block, clean_vectors, deal_out, large_blocks, list_sizes,
                                pack, place_centres, sample_vectors, squared_distances, unpack)
from quarry.llm.workers import ship_code
from quarry.session import new_output_dir
from quarry.sources.tables import materialize, read_table

MIN_COSINE = 0.9
SUBSPACES, CODES = 8, 256
#: What products of 32-bit vectors may be off by, with room to spare.
ROUNDING = 1e-4
#: Vectors that search a block at a time, and pairs found that are held before they are summed up.
SEARCHES, PAIRS = 1_024, 1 << 20


def train_codes(offsets: np.ndarray) -> list[np.ndarray]:
    """Code words for every subspace of the offsets from the centres."""
    return [place_centres(part, CODES) for part in np.array_split(offsets, min(SUBSPACES, offsets.shape[1]), axis=1)]


def encode(offsets: np.ndarray, codes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Code of every offset, and how far the coded offset is from it."""
    parts = np.array_split(offsets, len(codes), axis=1)
    chosen = [squared_distances(part, words).argmin(axis=1) for part, words in zip(parts, codes, strict=True)]
    coded = np.hstack([words[c] for words, c in zip(codes, chosen, strict=True)])
    return np.stack(chosen, axis=1).astype(np.uint8), np.linalg.norm(offsets - coded, axis=1)


def lists_to_search(values: np.ndarray, home: np.ndarray, centres: np.ndarray, places: np.ndarray, apart: np.ndarray,
                    reach: float) -> np.ndarray:
    """Which of the lists ``places`` can hold a vector within ``reach``: those whose border with list ``home`` is that near.

    ``apart`` holds the distances between the centres.
    """
    from_home = ((values - centres[home])**2).sum(axis=1, keepdims=True)
    return squared_distances(values, centres[places]) - from_home <= 2 * reach * apart[home][:, places] + ROUNDING


def searched_by(own: np.ndarray, other: np.ndarray, count: int) -> np.ndarray:
    """Whether a vector in block ``own`` searches block ``other``: of two blocks one searches the other, all about as many."""
    ahead = (other - own) % count
    return (2 * ahead < count) | ((2 * ahead == count) & (own < other))


def _local_groups(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of some links, and the smallest node that each reaches over them."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.split(ends, 2)
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if (new == label).all():
            return nodes, nodes[label]
        label = new


def near_vectors(table: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
                 min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links of every vector: ``id, n_links, component_id``, one row per row of ``table``.

    ``n_links`` counts the other vectors with a cosine of at least
    ``min_cosine``; ``component_id`` is the smallest id reachable over such
    links.  Unusable vectors (see ``clean_vectors``) have no links.
    """
    spark = table.sparkSession
    ship_code(spark)
    reach = float(np.sqrt(2 - 2 * min_cosine))
    points = materialize(clean_vectors(table, id_column, vector, unit=True), new_output_dir(spark, "unit-vectors"))
    # Equal vectors are searched once, under their smallest id.
    distinct = materialize(points.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")),
                           new_output_dir(spark, "distinct-vectors"))
    total = distinct.count()
    everyone = table.select(F.col(id_column).cast("long").alias("id"))
    if not total:
        return everyone.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    sample = sample_vectors(distinct)
    centres = place_centres(sample, int(np.clip(total // LIST_SIZE, 1, MOST_LISTS)))
    codes = train_codes(sample - centres[squared_distances(sample, centres).argmin(axis=1)])
    index = spark.sparkContext.broadcast((centres, codes))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, words = index.value
        for batch in batches:
            values = unpack(batch.column("v"))
            place = squared_distances(values, own).argmin(axis=1)
            code, error = encode(values - own[place], words)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place), pack(code), pa.array(error)],
                                             [*batch.schema.names, "list", "code", "error"])

    listed = materialize(distinct.mapInArrow(assign, "v binary, id long, copies long, list long, code binary, error double"),
                         new_output_dir(spark, "inverted-lists"))
    blocks = Blocks(list_sizes(listed, len(centres)), large_blocks(total, centres.shape[1]))
    schema = "block long, search boolean, id long, v binary, copies long, list long, code binary, error double"
    names = [field.split()[0] for field in schema.split(", ")]

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = blocks.of_members(batch.column("list").to_numpy(), batch.column("id").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(np.zeros(len(block), bool)),
                                              *(batch.column(n) for n in names[2:])], names)

    def searches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value[0]
        apart, places = np.sqrt(squared_distances(own, own)), np.arange(len(own))
        for batch in batches:
            lists = batch.column("list").to_numpy()
            row, block = blocks.of_searches(lists_to_search(unpack(batch.column("v")), lists, own, places, apart, reach))
            mine = searched_by(blocks.of_members(lists, batch.column("id").to_numpy())[row], block, blocks.count)
            row, block = row[mine], block[mine]
            rows = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(np.ones(len(row), bool)),
                                              *(rows.column(n) for n in names[2:])], names)

    def summed(a: np.ndarray, b: np.ndarray, copies_a: np.ndarray, copies_b: np.ndarray) -> pa.RecordBatch:
        nodes, least = _local_groups(a, b)
        links = np.bincount(np.searchsorted(nodes, np.concatenate([a, b])), np.concatenate([copies_b, copies_a]), len(nodes))
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(least), pa.array(links.astype(np.int64))],
                                          ["id", "least", "links"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, words = index.value
        apart = np.sqrt(squared_distances(own, own))
        known = None
        for held, asked in by_block(batches):
            if held is not known:
                known = held
                values, ids, copies, lists, error = (
                    unpack(held["v"].combine_chunks()), *(held[n].to_numpy() for n in ("id", "copies", "list", "error")))
                code, block = unpack(held["code"].combine_chunks(), np.uint8), held["block"][0].as_py()
                coded = own[lists] + np.hstack([w[k] for w, k in zip(words, code.T, strict=True)])
                # |q - c|^2 <= (reach + error)^2 for a search q of length 1 and a coded vector c, solved for their product.
                least = ((1 + (coded * coded).sum(axis=1) - (reach + error)**2 - ROUNDING) / 2).astype(np.float32)
                places = np.unique(lists)
                inside = [np.flatnonzero(lists == place) for place in places]
                parts = [coded[rows].astype(np.float32) for rows in inside]
            for first in range(0, len(asked), SEARCHES):
                part = asked.slice(first, SEARCHES)
                queries, query_ids, query_copies, home = (
                    unpack(part["v"].combine_chunks()), *(part[n].to_numpy() for n in ("id", "copies", "list")))
                at_home = blocks.of_members(home, query_ids) == block
                wanted = lists_to_search(queries, home, own, places, apart, reach)
                short, found, pairs = queries.astype(np.float32), [], 0
                for k, (rows, vectors) in enumerate(zip(inside, parts, strict=True)):
                    asking = np.flatnonzero(wanted[:, k])
                    for start in range(0, len(rows) if len(asking) else 0, SEARCHES):
                        there = rows[start:start + SEARCHES]
                        near = np.flatnonzero(short[asking] @ vectors[start:start + SEARCHES].T >= least[there])
                        row, member = asking[near // len(there)], there[near % len(there)]
                        # In its own block a vector meets both those that search for it and those it searches for.
                        once = np.where(at_home[row], query_ids[row] < ids[member], query_ids[row] != ids[member])
                        row, member = row[once], member[once]
                        linked = np.zeros(len(row), bool)
                        for some in range(0, len(row), 1 << 16):
                            at = slice(some, some + (1 << 16))
                            linked[at] = np.einsum("ij,ij->i", queries[row[at]], values[member[at]]) >= min_cosine
                        row, member = row[linked], member[linked]
                        if len(row):
                            found.append((query_ids[row], ids[member], query_copies[row], copies[member]))
                            pairs += len(row)
                        if pairs >= PAIRS:
                            yield summed(*(np.concatenate(c) for c in zip(*found, strict=True)))
                            found, pairs = [], 0
                if found:
                    yield summed(*(np.concatenate(c) for c in zip(*found, strict=True)))

    dealt = deal_out(listed.mapInArrow(members, schema), listed.mapInArrow(searches, schema), blocks)
    found = materialize(dealt.mapInArrow(search, "id long, least long, links long"), new_output_dir(spark, "vector-links"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    known = (distinct.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
             .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    # Rows that share an id are one vector to others, with the most links and the least group of them.
    known = points.join(known, "v").groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return everyone.join(known, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def run_vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings; the smallest id of each group is kept."""
    return near_vectors(read_table(spark, folder, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
