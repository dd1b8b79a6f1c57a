"""Pack token sequences of many lengths into fixed-length training sequences.

Documents are cut into pieces of at most the sequence length.  Only the
histogram of piece lengths is packed: lengths go longest first, each into the
shortest pack that has room, and packs of equal content are one pattern with a
count.  The patterns then say where the n-th piece of every length belongs.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.arrow_text import text_slices
from quarry.llm.library_tokens import LibraryEncoder, tokenizer_file
from quarry.llm.workers import ship_code
from quarry.session import new_output_dir
from quarry.sources.tables import materialize, read_table

SEQUENCE_TOKENS = 2048
END_ID = 1


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths that together use every length as often as ``counts`` says, each with its count."""
    packs: list[tuple[int, int, tuple | None, int]] = []  # least room last: (-room, order, (length, rest), count)
    order = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if packs and -packs[0][0] >= length:
                room, _, content, count = heapq.heappop(packs)
                if count > left:
                    heapq.heappush(packs, (room, (order := order + 1), content, count - left))
            else:
                room, content, count = -capacity, None, left
            used = min(count, left)
            heapq.heappush(packs, (room + length, (order := order + 1), (length, content), used))
            left -= used
    patterns = []
    for _, _, content, count in sorted(packs, key=lambda p: p[1]):
        lengths = []
        while content:
            lengths.append(content[0])
            content = content[1]
        patterns.append((lengths[::-1], count))
    return patterns


def places(patterns: list[tuple[list[int], int]]) -> np.ndarray:
    """Columns length, first rank, first sequence, offset: sorted, one row per place in a pattern."""
    rows, ranks, sequence = [], {}, 0
    for lengths, count in patterns:
        offset = 0
        for length in lengths:
            rank = ranks.get(length, 0)
            rows.append((length, rank, sequence, offset))
            ranks[length] = rank + count
            offset += length
        sequence += count
    table = np.array(rows, np.int64).reshape(-1, 4)
    return table[np.lexsort((table[:, 1], table[:, 0]))]


def token_pieces(docs: DataFrame, definition: str, id_column: str, text: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenize every text, add ``end_id`` and cut it: ``doc_id, start, length, ids_crc32, doc_tokens``."""
    spark = docs.sparkSession
    ship_code(spark)
    shared = spark.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = LibraryEncoder.of(shared.value)
        for batch in batches:
            for first, part in text_slices(batch.column(1)):
                ids, offsets = encoder.encode(part)
                document, rows = [], []
                for k in range(len(part)):
                    own = np.append(ids[offsets[k]:offsets[k + 1]], end_id).astype("<u4")
                    for start in range(0, len(own), capacity):
                        piece = own[start:start + capacity]
                        document.append(first + k)
                        rows.append((start, len(piece), zlib.crc32(piece), len(own)))
                columns = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(document)), *(pa.array(c) for c in columns)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def rank_within_length(pieces: DataFrame) -> DataFrame:
    """Number the pieces of every length from 0.

    A length may hold most pieces, so each is numbered in many parts, and a
    part starts at the number of pieces in the parts before it.
    """
    parts = 4 * int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    before = (pieces.groupBy("length", "part").agg(F.count("*").alias("size"))
              .withColumn("before", F.sum("size").over(Window.partitionBy("length").orderBy("part")) - F.col("size"))
              .drop("size"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start")) - 1
    return (pieces.withColumn("within", within).join(before, ["length", "part"])
            .withColumn("rank", F.col("before") + F.col("within")).drop("part", "before", "within"))


def pack_documents(docs: DataFrame, definition: str, id_column: str = "doc_id", text: str = "text",
                   capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``.  Null texts count as empty and are just the end id.
    """
    spark = docs.sparkSession
    pieces = materialize(token_pieces(docs, definition, id_column, text, capacity, end_id),
                         new_output_dir(spark, "token-pieces"))
    # At most one row per length, so this is small whatever the corpus holds.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = spark.sparkContext.broadcast(places(pack_histogram(counts, capacity)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, rank, sequence, offset = table.value.T
        keys = length << 48 | rank
        for batch in batches:
            own = batch.column("rank").to_numpy()
            row = np.searchsorted(keys, batch.column("length").to_numpy() << 48 | own, side="right") - 1
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence[row] + own - rank[row]), pa.array(offset[row])],
                [*kept.schema.names, "sequence_id", "offset"])

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    ranked = rank_within_length(pieces).select(*columns, "rank")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.select(*columns).schema)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def run_packing(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack(spark, read_table(spark, folder, "documents"), tokenizer)


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``pack_documents`` with a tokenizer file, by default ``word_bpe_49k.json`` in TOKENIZER_DIR."""
    with open(tokenizer or tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return pack_documents(docs, file.read())
