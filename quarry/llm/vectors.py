"""Shared parts of vector search: clean vectors, centres, and lists dealt out in blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors used to place centres and train codes, at most.
SAMPLE = 20_000
#: Vectors per list on average, and lists at most; both bound what workers hold in memory.
LIST_SIZE, MOST_LISTS = 256, 4_096
#: Vectors of one block, which a task holds in memory.
BLOCK_SIZE = 8_192
#: Where each vector meets most others, a table has about so many blocks, of so many numbers at most.
BLOCKS, BLOCK_NUMBERS = 16, 1 << 22


def usual_size(table: DataFrame, id_column: str, vector: str) -> int:
    """The most common number of components; 0 for a table without vectors."""
    sizes = table.filter(F.col(id_column).isNotNull() & (F.size(vector) > 0)).groupBy(F.size(vector).alias("size")).count()
    first = sizes.orderBy(F.desc("count"), "size").first()
    return first["size"] if first else 0


def clean_vectors(table: DataFrame, id_column: str, vector: str, unit: bool = False, size: int | None = None) -> DataFrame:
    """Usable vectors as ``id, v`` with ``v`` the bytes of 64-bit floats, divided by their length if ``unit``.

    Null, zero and empty vectors, those with a null, infinite or undefined
    component, and those that do not have ``size`` components (by default the
    most common number) are left out.
    """
    table = table.filter(F.col(id_column).isNotNull() & (F.size(vector) > 0))
    size = usual_size(table, id_column, vector) if size is None else size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
            length = np.linalg.norm(values, axis=1)
            good = np.isfinite(length) & (length > 0)
            values = values[good] / length[good, None] if unit else values[good]
            # Adding zero turns -0.0 into 0.0, so equal vectors have equal bytes.
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(good)), pack(values + 0.0)], ["id", "v"])

    doubles = F.col(vector).cast("array<double>")
    return (table.filter(F.size(vector) == size).select(F.col(id_column).cast("long").alias("id"), doubles.alias("v"))
            .mapInArrow(run, "id long, v binary"))


def pack(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.ascontiguousarray(values)], pa.binary())


def unpack(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    """Matrix with one row per value of a binary column."""
    rows = column.to_numpy(zero_copy_only=False)
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1)


def sample_vectors(points: DataFrame, most: int = SAMPLE) -> np.ndarray:
    """A bounded sample of ``id, v``: those whose ids hash lowest."""
    rows = points.orderBy(F.xxhash64("id"), "id").limit(most).select("v").toArrow()
    return unpack(rows["v"].combine_chunks()) if rows.num_rows else np.zeros((0, 1))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1), 0)


def place_centres(sample: np.ndarray, count: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """Centres of ``count`` clusters at most, by k-means from distinct sampled vectors."""
    distinct = np.unique(sample, axis=0)
    rng = np.random.default_rng(seed)
    centres = distinct[rng.choice(len(distinct), min(count, len(distinct)), replace=False)]
    for _ in range(rounds):
        nearest = squared_distances(sample, centres).argmin(axis=1)
        found, starts = np.unique(np.sort(nearest), return_index=True)
        order = np.argsort(nearest, kind="stable")
        sums = np.add.reduceat(sample[order], starts, axis=0)
        centres = centres.copy()
        centres[found] = sums / np.diff(np.append(starts, len(sample)))[:, None]
    return centres


class Blocks:
    """Which blocks hold which lists.

    Small lists share a block and a list larger than a block has several, so no
    task holds more than about one block, however many vectors are alike.
    """

    def __init__(self, sizes: np.ndarray, capacity: int = BLOCK_SIZE) -> None:
        self.first, self.parts = np.zeros(len(sizes), np.int64), np.maximum(-(-sizes // capacity), 1)
        block = used = 0
        for k, size in enumerate(sizes.tolist()):
            if used and used + size > capacity:
                block, used = block + 1, 0
            self.first[k] = block
            used += size
            if self.parts[k] > 1:
                block, used = block + int(self.parts[k]), 0
        self.count = block + 1

    def of_members(self, lists: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return self.first[lists] + (ids * 0x9E3779B1 >> 16) % self.parts[lists]

    def of_searches(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and blocks to visit, for a table of which row wants which list."""
        visits = np.zeros((len(wanted), self.count), bool)
        for k in range(wanted.shape[1]):
            visits[:, self.first[k]:self.first[k] + self.parts[k]] |= wanted[:, k, None]
        return np.nonzero(visits)


def large_blocks(total: int, components: int) -> int:
    """Vectors of a block where most blocks are searched for most vectors: fewer blocks need fewer copies of these."""
    return int(np.clip(total // BLOCKS, BLOCK_SIZE // 2, max(BLOCK_SIZE, BLOCK_NUMBERS // components)))


def deal_out(members: DataFrame, searches: DataFrame, blocks: Blocks) -> DataFrame:
    """Bring each block's members, then its searches, to a task of its own in this order.

    Both have the same columns, with ``block`` and ``search`` (false, true) among them.
    """
    return (members.unionByName(searches).repartitionById(blocks.count, F.col("block").cast("int"))
            .sortWithinPartitions("block", "search", "id"))


def by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Pairs of (all members of a block, some of its searches) from rows that ``deal_out`` sorted."""
    held: list[pa.RecordBatch] = []
    current, members = None, None
    for batch in batches:
        block = batch.column("block").to_numpy()
        search = batch.column("search").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(block) != 0) | (search[1:] != search[:-1])) + 1
        for a, b in zip([0, *cuts], [*cuts, len(block)], strict=True):
            if a == b:
                continue
            if block[a] != current:
                current, held, members = block[a], [], None
            part = batch.slice(a, b - a)
            if not search[a]:
                held.append(part)
            elif held:
                members = members or pa.Table.from_batches(held).combine_chunks()
                yield members, pa.Table.from_batches([part]).combine_chunks()


def list_sizes(members: DataFrame, lists: int) -> np.ndarray:
    """Number of members per list; one small row per list."""
    sizes = np.zeros(lists, np.int64)
    for row in members.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    return sizes


def top_rows(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best of ``query_id, vec_id, score`` per query, ranked from 1; ties to the smaller id."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
