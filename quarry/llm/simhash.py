"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints differ in at most 2r bits exactly when some 64-bit value lies
within r bits of both.  So every distinct fingerprint is sent to all values
within r bits of itself, and fingerprints that meet at a value are near
duplicates.  At most 65 distinct fingerprints can meet at one value for r = 1,
however many copies a document has.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.workers import ship_code
from quarry.session import new_output_dir
from quarry.sources.tables import materialize, read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the hashes of all word shingles, as an unsigned integer.

    A-Z is lower-cased and words are split at ASCII white space.  A text with
    fewer words than a shingle is one shingle; without words (or null) it is 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts, ends[width - 1:].tolist(), strict=True)], ">u8")
    votes = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first:first + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def fingerprint(spark: SparkSession, text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``text_fingerprint`` of a column, as a signed 64-bit integer."""
    ship_code(spark)

    @F.arrow_udf("long")
    def run(column: pa.Array) -> pa.Array:
        values = (text_fingerprint(t.as_py(), shingle_words) for t in column)
        return pa.array(np.fromiter(values, np.uint64, len(column)).view(np.int64))

    return run(text)


def _within(bits: int) -> Column:
    """All 64-bit masks with at most ``bits`` bits set."""
    masks = [sum(1 << k for k in chosen) for n in range(bits + 1) for chosen in combinations(range(64), n)]
    return F.array(*(F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks))


def fingerprint_groups(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Give every row of ``id, fingerprint`` the smallest id reachable over near fingerprints.

    Fingerprints are linked when at most ``max_bits`` bits differ; ``max_bits``
    must be even.  Equal fingerprints are handled as one.  Returns ``id,
    fingerprint, component_id``.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    distinct = fingerprints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    near = F.transform(_within(max_bits // 2), lambda mask: F.col("fingerprint").bitwiseXOR(mask))
    sent = distinct.select("fingerprint", F.explode(near).alias("value")).repartition("value")
    hubs = (sent.groupBy("value").agg(F.min("fingerprint").alias("hub"), F.max("fingerprint").alias("last"))
            .filter("hub < last").select("value", "hub"))
    links = (sent.join(hubs, "value").filter("fingerprint <> hub")
             .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hub"))) <= max_bits)
             .select(F.col("fingerprint").alias("a"), F.col("hub").alias("b")))
    groups = connected_components(links)
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(smallest, "component").select("fingerprint", "component_id")
    return fingerprints.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Near-duplicate groups of a document table: ``id, fingerprint, component_id``, one row per document.

    Rows with a null id are left out; texts without words all share fingerprint 0 and so one group.
    """
    spark = docs.sparkSession
    prints = materialize(
        docs.filter(F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("id"), fingerprint(spark, text, shingle_words).alias("fingerprint")),
        new_output_dir(spark, "fingerprints"))
    return fingerprint_groups(prints, max_bits)


def run_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest id of every near-duplicate group; columns stay as they are.

    Rows without an id are in no group and stay.  Of rows that share an id and
    a text one stays; other texts under that id stay with it.
    """
    kept = near_duplicates(docs, id_column, text).filter("id = component_id").select(F.col("id").alias(id_column))
    repeated = docs.groupBy(id_column).agg(F.count("*").alias("rows")).filter("rows > 1").select(id_column)
    chosen = docs.join(kept, id_column, "left_semi")
    return (chosen.join(repeated, id_column, "left_anti")
            .unionByName(chosen.join(repeated, id_column, "left_semi").dropDuplicates([id_column, text]))
            .unionByName(docs.filter(F.col(id_column).isNull()))).select(*docs.columns)
