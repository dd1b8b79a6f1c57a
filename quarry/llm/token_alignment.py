"""Align the tokens of two tokenizers and count which tokens stand for the same text.

Tokens of both are cut from the same bytes, so their byte ranges tell which of
them overlap.  An overlapping pair is a link; its count is the number of
documents that hold it.  Distinct pairs are numbered by a minimal perfect hash.
Tasks count documents in dense vectors by these numbers, which are summed as a
tree.  A second pass aligns the documents again and looks their links up; the
pair stored under a number confirms each find.
"""

from __future__ import annotations

import base64
import hashlib
import json
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow_text import ragged_take, text_slices
from quarry.llm.bpe import byte_letters
from quarry.llm.library_tokens import tokenizer_file
from quarry.llm.perfect_hash import PerfectHash, build_shard, shard_of
from quarry.llm.storage import store
from quarry.llm.workers import ship_code
from quarry.session import new_output_dir
from quarry.sources.tables import read_table

#: How the byte-level tokenizer splits text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pairs in one shard of the hash, pairs looked up in one pass, and entries of a count vector sent in one row.
SHARD_PAIRS, PASS_PAIRS, VECTOR_PART = 1 << 18, 1 << 25, 1 << 16


class Vocabularies(NamedTuple):
    """What workers need to build both tokenizers."""

    byte_bpe: str  # text of a ``tokenizers`` JSON file
    pieces: str  # base64 of a ``sentencepiece`` model


class TokenPair:
    """Both tokenizers and the bytes of their tokens.

    Texts are cut into units, which start with a space after a character that
    is no white space.  Neither tokenizer has tokens across such a place, so
    each distinct unit is encoded once.
    """

    _built: dict[Vocabularies, TokenPair] = {}

    def __init__(self, files: Vocabularies) -> None:
        import sentencepiece
        import tiktoken

        model = json.loads(files.byte_bpe)
        special = {t["content"] for t in model.get("added_tokens", [])}  # only ever plain text here
        vocabulary = {piece: i for piece, i in model["model"]["vocab"].items() if piece not in special}
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids are not in the order of its merges")
        to_byte = {letter: value for value, letter in enumerate(byte_letters())}
        ranks = {bytes(to_byte[c] for c in piece): i for piece, i in vocabulary.items()}
        self._first = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self._second = sentencepiece.SentencePieceProcessor(model_proto=base64.b64decode(files.pieces))
        first = {i: piece for piece, i in ranks.items()}
        self._pieces = pa.array([
            bytes([int(piece[3:5], 16)]) if self._second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self._second.id_to_piece, range(len(self._second))))], pa.large_binary())
        self.sizes = [np.array([len(first.get(i, b"")) for i in range(max(first) + 1)]),
                      np.diff(np.frombuffer(self._pieces.buffers()[1], np.int64))]
        self.ids = max(map(len, self.sizes))  # ids of either are below this
        self.packed = np.dtype("<u2" if self.ids <= 1 << 16 else "<u4")
        #: Every id as text, before a comma, a bar and a semicolon.
        self.names = pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(self.ids)], pa.large_binary())

    @classmethod
    def of(cls, files: Vocabularies) -> TokenPair:
        """This worker's tokenizers, built on first use."""
        if files not in cls._built:
            cls._built[files] = cls(files)
        return cls._built[files]

    def _encode_first(self, units: pa.Array, loose: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units and their number by unit; units that are not ``loose`` are encoded as one text."""
        order = np.concatenate((np.flatnonzero(~loose), np.flatnonzero(loose)))
        bound = units.filter(pa.array(~loose))
        whole = "".join(bound.to_pylist())
        ids = self._first.encode_to_numpy(whole).astype(np.int64) if whole else np.zeros(0, np.int64)
        ends = np.cumsum(pc.binary_length(bound).to_numpy())
        borders = np.searchsorted(np.cumsum(self.sizes[0][ids]), ends) + 1
        alone = [self._first.encode_ordinary(u) for u in units.filter(pa.array(loose)).to_pylist()]
        lengths = np.concatenate((np.diff(borders, prepend=0), np.fromiter(map(len, alone), np.int64, len(alone))))
        ids = np.concatenate((ids, np.fromiter(chain.from_iterable(alone), np.int64)))
        starts, counts = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        starts[order], counts[order] = np.cumsum(lengths) - lengths, lengths
        return ragged_take(ids, starts, counts), counts

    def _encode_second(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all units, their number by unit, and which units these ids do not give back."""
        texts = units.to_pylist()
        found = self._second.encode([u[1:] for u in texts], num_threads=1)  # it puts a space before every text
        if " " in texts:
            found[texts.index(" ")] = [self._second.piece_to_id("▁")]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int64, int(counts.sum()))
        spelled = self._pieces.take(pa.array(ids))
        ends = np.frombuffer(spelled.buffers()[1], np.int64)[np.concatenate(([0], np.cumsum(counts)))]
        own = np.frombuffer(units.buffers()[1], np.int64)[:len(units) + 1]
        changed = np.diff(ends) != np.diff(own)
        same = np.flatnonzero(~changed)
        sizes = np.diff(own)[same]
        letters = [ragged_take(np.frombuffer(column.buffers()[2] or b"", np.uint8), bounds[same], sizes)
                   for column, bounds in ((spelled, ends), (units, own))]
        changed[np.repeat(same, sizes)[letters[0] != letters[1]]] = True
        return ids, counts, changed

    def encode(self, text: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Packed ids of a space and each text by both tokenizers; none where a text is empty or changes on the way."""
        own = [b" " + t.encode() if t else b"" for t in text.to_pylist()]
        sizes = np.fromiter(map(len, own), np.int64, len(own))
        offsets, letters = np.concatenate(([0], np.cumsum(sizes))), b"".join(own)
        if not letters:
            return (pa.array([b""] * len(own), pa.binary()),) * 2
        data = np.frombuffer(letters, np.uint8)
        solid = data > 32  # ends a character that is surely no white space
        solid[1:] &= (data[1:] < 128) | ~np.isin(data[:-1], [0xC2, 0x80, 0x81, 0x9A])
        cut = data == 32
        cut[1:] &= solid[:-1]
        cut[offsets[:-1][sizes > 0]] = True
        starts = np.flatnonzero(cut)
        units = pa.Array.from_buffers(pa.large_string(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(letters)]).dictionary_encode()
        sequence = units.indices.to_numpy()
        loose = np.zeros(len(units.dictionary), bool)
        loose[sequence[~solid[np.append(starts[1:], len(data)) - 1]]] = True
        second, second_counts, changed = self._encode_second(units.dictionary)
        bounds = np.searchsorted(starts, offsets)
        spoilt = np.diff(np.concatenate(([0], np.cumsum(changed[sequence])))[bounds]) > 0
        kept = np.repeat(~spoilt, np.diff(bounds))
        packed = []
        for ids, counts in (self._encode_first(units.dictionary, loose), (second, second_counts)):
            lengths = counts[sequence] * kept
            flat = ragged_take(ids.astype(self.packed), (np.cumsum(counts) - counts)[sequence], lengths)
            ends = np.concatenate(([0], np.cumsum(lengths)))[bounds] * self.packed.itemsize
            packed.append(pa.Array.from_buffers(pa.large_binary(), len(own), [None, pa.py_buffer(ends), pa.py_buffer(flat)]))
        return tuple(p.cast(pa.binary()) for p in packed)


class Links(NamedTuple):
    """Tokens of some texts and the pairs of them that overlap."""

    first: np.ndarray  # ids
    second: np.ndarray
    texts: tuple[np.ndarray, np.ndarray]  # which text each token is from
    at: np.ndarray  # place of each link's first token among all
    pairs: np.ndarray  # distinct linked ids, two in one number
    pair: np.ndarray  # which of them each link has
    closing: tuple[np.ndarray, np.ndarray]  # tokens after which both tokenizers have a border


def align(first: pa.Array, second: pa.Array, pair: TokenPair) -> Links:
    """Overlaps of the tokens of each text, given as packed ids by both tokenizers."""
    ids, texts, starts, ends = [], [], [], []
    for column, sizes in zip((first, second), pair.sizes, strict=True):
        column = column.cast(pa.large_binary())
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        own = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]].view(pair.packed).astype(np.int64)
        ids.append(own)
        texts.append(np.repeat(np.arange(len(column)), np.diff(bounds) // pair.packed.itemsize))
        ends.append(np.cumsum(sizes[own]))
        starts.append(ends[-1] - sizes[own])
    begin = np.searchsorted(ends[1], starts[0], side="right")
    counts = np.searchsorted(starts[1], ends[0], side="left") - begin
    at = np.repeat(np.arange(len(ids[0])), counts)
    keys = pa.array(ids[0][at] * len(pair.sizes[1]) + ragged_take(ids[1], begin, counts)).dictionary_encode()
    closing = tuple(np.isin(ends[i], ends[1 - i], assume_unique=True) for i in range(2))
    return Links(*ids, tuple(texts), at, keys.dictionary.to_numpy(), keys.indices.to_numpy(), closing)


def group_digests(links: Links, pair: TokenPair, count: int) -> list[str]:
    """SHA-256 of every text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty for texts without tokens."""
    closing_a, closing_b = links.closing
    groups_a, groups_b = (np.cumsum(c) - c for c in links.closing)  # groups before each token's own
    ends_a, ends_b = np.flatnonzero(closing_a) + 1, np.flatnonzero(closing_b) + 1
    written = np.empty(len(groups_a) + len(groups_b), np.int64)
    written[np.arange(len(groups_a)) + np.append(0, ends_b)[groups_a]] = links.first + closing_a * pair.ids
    written[np.arange(len(groups_b)) + ends_a[groups_b]] = links.second + closing_b * (2 * pair.ids)
    names = pair.names.take(pa.array(written))
    ends = np.frombuffer(names.buffers()[1], np.int64)
    data = memoryview(names.buffers()[2] or b"")
    tokens = np.cumsum(sum(np.bincount(t, minlength=count) for t in links.texts)) if len(written) else np.zeros(count, int)
    bounds = ends[np.concatenate(([0], tokens))].tolist()
    return [hashlib.sha256(data[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


Stream = Iterator[tuple[pa.RecordBatch, Links]]


def _over_tokens(tokens: DataFrame, files: "Broadcast", schema: str,
                 work: Callable[[TokenPair, Stream], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Align all documents, some at a time, and hand them to ``work``, once per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenPair.of(files.value)
        parts = (batch.slice(first, 500) for batch in batches for first in range(0, batch.num_rows, 500))
        return work(pair, ((part, align(part.column("first"), part.column("second"), pair)) for part in parts))

    return tokens.mapInArrow(run, schema)


def _summed(parts: DataFrame, *keys: str) -> DataFrame:
    """Add up the pieces of count vectors that begin at the same number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total = None, np.zeros(0, np.int64)
        for batch in batches:
            for start, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if start != now:
                    yield from piece(now, total)
                    now, total = start, np.zeros(len(counts.as_buffer()) // 8, np.int64)
                total += np.frombuffer(counts.as_buffer(), np.int64)
        yield from piece(now, total)

    def piece(start: int | None, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        if start is not None:
            yield pa.RecordBatch.from_arrays([pa.array([start]), pa.array([counts.tobytes()], pa.binary())], ["start", "counts"])

    return parts.repartition(*keys).sortWithinPartitions("start").select("start", "counts").mapInArrow(
        run, "start long, counts binary")


def _count_documents(tokens: DataFrame, files: "Broadcast", index: "Broadcast", size: int) -> np.ndarray:
    """Documents that hold each numbered pair: the dense vectors of all tasks, summed as a tree."""
    def work(_: TokenPair, stream: Stream) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(size, np.int64)
        for _, links in stream:
            number = index.value.number(links.pairs)
            held = pc.unique(pa.array(links.texts[0][links.at] << 32 | links.pair)).to_numpy() & (1 << 32) - 1
            documents = np.bincount(held, minlength=len(number))
            vector[number[number >= 0]] += documents[number >= 0]
        for start in range(0, size, VECTOR_PART):
            part = vector[start:start + VECTOR_PART]
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([start]), pa.array([part.tobytes()], pa.binary())], ["start", "counts"])

    parts = _over_tokens(tokens, files, "start long, counts binary", work).withColumn("branch", F.spark_partition_id() % 32)
    out = np.zeros(size, np.int64)
    for row in _summed(_summed(parts, "start", "branch"), "start").toLocalIterator():
        counts = np.frombuffer(row.counts, np.int64)
        out[row.start:row.start + len(counts)] = counts
    return out


def _number_pairs(tokens: DataFrame, files: "Broadcast") -> tuple[DataFrame, int]:
    """Shards of the hash over all distinct pairs: ``shard, sizes, blocks, keys``; and how many shards there are."""
    def pairs(_: TokenPair, stream: Stream) -> Iterator[pa.RecordBatch]:
        for _, links in stream:
            yield pa.RecordBatch.from_arrays([pa.array(links.pairs)], ["key"])

    spark = tokens.sparkSession
    distinct = store(_over_tokens(tokens, files, "key long", pairs).distinct(), new_output_dir(spark, "token-pairs"))
    shards = 1 + distinct.count() // SHARD_PAIRS

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(shard_of(batch.column(0).to_numpy(), shards)), batch.column(0)],
                                             ["shard", "key"])

    def build(group: pa.Table) -> pa.Table:
        parts = build_shard(group.column("key").to_numpy())
        return pa.table({"shard": group.column("shard")[:1],
                         **{name: pa.array([part.tobytes()], pa.binary())
                            for name, part in zip(("sizes", "blocks", "keys"), parts, strict=True)}})

    built = distinct.mapInArrow(shard, "shard long, key long").groupBy("shard").applyInArrow(
        build, "shard long, sizes binary, blocks binary, keys binary")
    return store(built, new_output_dir(spark, "token-pair-hash")), shards


def _tokenize(docs: DataFrame, files: "Broadcast", id_type: str) -> DataFrame:
    """Packed ids of every text (``id, text``) by both tokenizers: ``id, first, second``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenPair.of(files.value)
        for batch in batches:
            for first, part in text_slices(batch.column(1)):
                ids = pair.encode(part)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), *ids], ["id", "first", "second"])

    return docs.mapInArrow(run, f"id {id_type}, first binary, second binary")


def align_tokenizers(docs: DataFrame, files: Vocabularies, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its tokens by both tokenizers, their common groups, and how usual its links are.

    Columns: ``id, n_a, n_b, n_groups, n_links``; ``n_best``, the links whose
    count is the highest of their first token; ``count_sum``, the counts of all
    links; ``groups_sha256``.  Null and empty texts, and those that the second
    tokenizer changes, have no tokens: zeros and an empty text.  Repeated rows
    count as documents of their own.

    At most ``PASS_PAIRS`` pairs are counted and broadcast at a time.  There are
    never more pairs than the product of both vocabularies, so the number of
    passes has a bound, whatever the size of the corpus.
    """
    spark = docs.sparkSession
    ship_code(spark)
    shared = spark.sparkContext.broadcast(files)
    id_type = docs.schema[id_column].dataType.simpleString()
    tokens = store(
        _tokenize(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")), shared, id_type).withColumn(
            "row", F.monotonically_increasing_id()), new_output_dir(spark, "token-pairs-of-texts"))
    pair = TokenPair.of(files)
    width = len(pair.sizes[1])
    hashed, shards = _number_pairs(tokens, shared)

    best = np.zeros(len(pair.sizes[0]), np.int64)
    passes = []
    step = max(1, PASS_PAIRS // SHARD_PAIRS)
    for first in range(0, shards, step):
        rows = {r.shard: r for r in hashed.filter((F.col("shard") >= first) & (F.col("shard") < first + step)).collect()}
        own = [rows.get(s) for s in range(first, min(first + step, shards))]
        index = PerfectHash.of(shards, first, [
            (np.frombuffer(r.sizes, np.int64), np.frombuffer(r.blocks, np.uint64)) if r else
            (np.zeros(0, np.int64), np.zeros(0, np.uint64)) for r in own])
        ordered = np.concatenate([np.frombuffer(r.keys if r else b"", np.int64) for r in own])
        # Numbers run through all levels of a shard before the next shard begins, as its keys do.
        hash_ = spark.sparkContext.broadcast(index)
        counts = _count_documents(tokens, shared, hash_, len(ordered))
        np.maximum.at(best, ordered // width, counts)
        passes.append((hash_, spark.sparkContext.broadcast((ordered, counts))))
    highest = spark.sparkContext.broadcast(best)

    def looked_up(index: "Broadcast", table: "Broadcast", described: bool) -> DataFrame:
        def work(pair: TokenPair, stream: Stream) -> Iterator[pa.RecordBatch]:
            ordered, counts = table.value
            for part, links in stream:
                size = part.num_rows
                number = index.value.number(links.pairs)
                if len(ordered):
                    number[ordered[number] != links.pairs] = -1
                number = number[links.pair]
                known = number >= 0
                count = counts[number[known]]
                text = links.texts[0][links.at]
                usual = count == highest.value[links.first[links.at[known]]]
                sums = np.zeros(size, np.int64)
                np.add.at(sums, text[known], count)
                columns = [part.column("id"), part.column("row"),
                           *(np.bincount(t, minlength=size) for t in links.texts),
                           np.bincount(links.texts[0][links.closing[0]], minlength=size), np.bincount(text, minlength=size),
                           np.bincount(text[known][usual], minlength=size), sums,
                           group_digests(links, pair, size) if described else [""] * size]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

        names = ["id", "row", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
        return _over_tokens(tokens, shared, f"id {id_type}, row long, n_a long, n_b long, n_groups long, n_links long, "
                                            "n_best long, count_sum long, groups_sha256 string", work)

    found = [looked_up(*tables, described=not i) for i, tables in enumerate(passes)]
    if len(found) > 1:
        same = [F.max(c).alias(c) for c in ("id", "n_a", "n_b", "n_groups", "n_links")]
        found = [reduce(DataFrame.unionByName, found).groupBy("row").agg(
            *same, F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"),
            F.max("groups_sha256").alias("groups_sha256"))]
    return found[0].select("id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def run_token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align a byte-level BPE with a sentencepiece vocabulary over all documents."""
    with open(tokenizer_file("byte_bpe_50k.json", tokenizers), encoding="utf-8") as file:
        byte_bpe = file.read()
    with open(tokenizer_file("piece_bpe_32k.model", tokenizers), "rb") as file:
        pieces = base64.b64encode(file.read()).decode()
    return align_tokenizers(read_table(spark, folder, "documents"), Vocabularies(byte_bpe, pieces)).withColumnRenamed(
        "id", "doc_id")
