"""Remove passages that an earlier document holds as well, word for word.

A window is a number of consecutive words.  Every window is known by its seed,
the least hash among the short word sequences inside it, so equal windows have
equal seeds wherever they stand, and neighbouring windows mostly share one.

1. Seeds that occur in more than one document are found by grouping.
2. The phrases around these seeds are cut out of the documents and dealt into
   shards by seed.  A shard confirms which windows recur, by their words, and
   in which document each stands first.
3. Every shard compiles its confirmed windows into an Aho-Corasick automaton
   and streams all phrases dealt to it through that, which locates every
   occurrence.  Words covered by one that stands first in an earlier document go.

Seeds only say where to look; words decide what goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow_text import list_offsets, text_slices
from quarry.llm.storage import store
from quarry.llm.words import Words, sequence_hashes, split_words
from quarry.llm.workers import ship_code
from quarry.session import new_output_dir
from quarry.sources.tables import read_table

WINDOW_WORDS = 13
SEED_WORDS = 5
#: Documents sampled to learn which word sequences are very common, and in how many of them such a sequence stands.
SAMPLED_DOCUMENTS, COMMON_IN = 4_000, 20
#: Seeds whose phrases one automaton holds, and phrases one task streams through it.
SHARD_SEEDS, TASK_PHRASES = 20_000, 500_000
#: Slots that mark common sequences, as a power of two.
SLOTS = 20


def find_phrases(words: Words, common: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share a seed: text, first word within it, number of words, seed.

    ``common`` marks slots of very common sequences.  These become seeds only
    where a window holds nothing rarer, so that few phrases meet at one seed.
    """
    size = min(SEED_WORDS, window)
    sequences = sequence_hashes(words.hashes(), size)
    count = len(words.ends) - window
    if count <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    seeds = sequences >> np.uint64(1) | common[sequences >> np.uint64(64 - SLOTS)].astype(np.uint64) << np.uint64(63)
    width, reach = window - size + 1, 1
    while reach < width:  # least of ``reach`` neighbours, doubled until it spans the window
        step = min(reach, width - reach)
        seeds = np.minimum(seeds[:-step], seeds[step:])
        reach += step
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    whole = text[:count] == text[window - 1:]
    first = whole.copy()
    first[1:] &= ~whole[:-1] | (seeds[1:] != seeds[:-1])
    last = whole.copy()
    last[:-1] &= ~whole[1:] | (seeds[1:] != seeds[:-1])
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return text[starts], starts - words.offsets[text[starts]], ends - starts + window, seeds[starts]


class PhraseAutomaton:
    """Aho-Corasick automaton over what stands in several documents.

    Phrases that recur as a whole are patterns, and so are windows that lie in
    several different phrases.  A word is spelled with two letters from separate
    ranges, since automata are slow where many letters can follow each other.
    """

    def __init__(self, phrases: pa.Array, first: np.ndarray, last: np.ndarray, window: int) -> None:
        """``first`` and ``last`` are the least and greatest id of the documents that hold each distinct phrase."""
        import ahocorasick

        words = split_words(phrases)
        coded = words.column().dictionary_encode()
        self.vocabulary = coded.dictionary
        self.base = int(len(self.vocabulary) ** .5) + 1
        spelled = self._spell(coded.indices.to_numpy())
        windows: dict[str, tuple[int, int, int]] = {}
        patterns: dict[str, int] = {}  # each with the first document that holds it
        for start, end, low, high in zip((words.offsets[:-1] * 2).tolist(), (words.offsets[1:] * 2).tolist(),
                                         first.tolist(), last.tolist(), strict=True):
            if low < high:
                patterns[spelled[start:end]] = low
            for at in range(start, end - 2 * window + 1, 2):
                key = spelled[at:at + 2 * window]
                known = windows.get(key)
                windows[key] = (low, high, start) if known is None else (
                    min(low, known[0]), max(high, known[1]), start if known[2] == start else -1)
        patterns |= {key: low for key, (low, high, phrase) in windows.items() if phrase < 0 and low < high}
        self.first = np.fromiter(patterns.values(), np.int64, len(patterns))
        self.length = np.fromiter(map(len, patterns), np.int64, len(patterns)) // 2
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, pattern in enumerate(patterns):
            self.automaton.add_word(pattern, number)
        self.automaton.make_automaton()

    def _spell(self, codes: np.ndarray) -> str:
        """Codes as letters; -1 becomes letters that no pattern has."""
        codes = codes.astype(np.int64)
        letters = np.stack([codes // self.base + 0x10000, codes % self.base + 0x80000], axis=1)
        letters[codes < 0] = 1
        return letters.astype("<u4").tobytes().decode("utf-32-le")

    def locate(self, phrases: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words known from an earlier document: phrase, first word in it, end (these stretches may overlap)."""
        words = split_words(phrases)
        codes = pc.fill_null(pc.index_in(words.column(), self.vocabulary), -1).to_numpy()
        borders = words.offsets[1:] + np.arange(len(ids))  # every phrase is followed by an unknown word
        spelled = self._spell(np.insert(codes, words.offsets[1:], -1))
        hits = np.array(list(self.automaton.iter(spelled)) if len(self.first) else [], np.int64).reshape(-1, 2)
        phrase = np.searchsorted(borders, hits[:, 0] // 2)
        known = self.first[hits[:, 1]] < ids[phrase]
        phrase, pattern = phrase[known], hits[known, 1]
        end = hits[known, 0] // 2 + 1 - (words.offsets[:-1] + np.arange(len(ids)))[phrase]
        start = end - self.length[pattern]
        # Of stretches that begin within one another, as windows do, one long stretch is left.
        joined = np.zeros(len(phrase) + 1, bool)
        joined[1:-1] = (phrase[1:] == phrase[:-1]) & (start[1:] >= start[:-1]) & (start[1:] <= end[:-1])
        return phrase[~joined[:-1]], start[~joined[:-1]], end[~joined[1:]]


def common_slots(docs: DataFrame) -> np.ndarray:
    """Slots of word sequences that a bounded sample of documents shows to be very common.

    They only steer which sequence becomes a seed, never what is removed.
    """
    spark = docs.sparkSession
    share = min(1.0, SAMPLED_DOCUMENTS / max(1, docs.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                words = split_words(part)
                slots = (sequence_hashes(words.hashes(), SEED_WORDS) >> np.uint64(64 - SLOTS)).astype(np.int64)
                text = np.repeat(np.arange(len(part)), np.diff(words.offsets))[:len(slots)]
                once = np.unique(text << SLOTS | slots) & (1 << SLOTS) - 1
                slots, counts = np.unique(once, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts)], ["slot", "documents"])

    marked = np.zeros(1 << SLOTS, bool)
    rows = docs.select("text").sample(share, seed=7).mapInArrow(run, "slot long, documents long").groupBy("slot").agg(
        F.sum("documents").alias("documents")).filter(F.col("documents") >= COMMON_IN).select("slot").collect()
    marked[[row.slot for row in rows]] = True
    return marked


def _phrases_of(docs: DataFrame, common: "Broadcast", window: int) -> DataFrame:
    """``id, row, start, words, seed`` of every phrase of ``docs`` (``id, row, text``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column(2)):
                text, start, count, seed = find_phrases(split_words(part), common.value, window)
                at = pa.array(text + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array(start, pa.int32()),
                     pa.array(count, pa.int32()), pa.array(seed.view(np.int64))], ["id", "row", "start", "words", "seed"])

    return docs.mapInArrow(run, "id long, row long, start int, words int, seed long")


def _cut_phrases(docs: DataFrame) -> DataFrame:
    """Texts of the phrases listed in ``places``: ``id, row, start, shard, phrase``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column(2)):
                places = batch.column(3).slice(first, len(part))
                text = np.repeat(np.arange(len(part)), np.diff(list_offsets(places)))
                shard, start, count = (places.flatten().field(i) for i in range(3))
                words = split_words(part)
                phrases = words.passages(words.offsets[text] + start.to_numpy(), count.to_numpy().astype(np.int64))
                at = pa.array(text + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), start, shard, phrases.cast(pa.string())],
                    ["id", "row", "start", "shard", "phrase"])

    return docs.mapInArrow(run, "id long, row long, start int, shard int, phrase string")


def _locate(phrases: DataFrame, found: DataFrame, window: int) -> DataFrame:
    """Stream all ``phrases`` through the automata of their shards: ``row, start, end`` of the words to remove."""
    tasks = phrases.groupBy("shard").agg(F.ceil(F.count("*") / TASK_PHRASES).cast("int").alias("tasks"))
    known = found.join(F.broadcast(tasks), "shard").select(
        "shard", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"), F.lit(0).alias("step"),
        F.col("first").alias("id"), F.col("last").alias("row"), F.lit(0).alias("start"), "phrase")
    streamed = phrases.join(F.broadcast(tasks), "shard").select(
        "shard", F.pmod(F.hash("row"), "tasks").alias("task"), F.lit(1).alias("step"), "id", "row", "start", "phrase")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parts, automaton = None, [], None
        for batch in batches:
            shard, task, step, ids, rows, starts = (batch.column(i).to_numpy() for i in range(6))
            edges = np.flatnonzero((np.diff(shard) != 0) | (np.diff(task) != 0) | (np.diff(step) != 0)) + 1
            for begin, end in zip([0, *edges.tolist()], [*edges.tolist(), len(shard)], strict=True):
                if begin == end:
                    continue
                if group != (shard[begin], task[begin]):
                    group, parts, automaton = (shard[begin], task[begin]), [], None
                own, text = slice(begin, end), batch.column(6).slice(begin, end - begin)
                if not step[begin]:
                    parts.append((text, ids[own], rows[own]))
                    continue
                if automaton is None:
                    automaton = PhraseAutomaton(pa.concat_arrays([p[0] for p in parts]), np.concatenate([p[1] for p in parts]),
                                                np.concatenate([p[2] for p in parts]), window)
                    parts = []
                at, first, last = automaton.locate(text, ids[own])
                base = starts[own][at]
                yield pa.RecordBatch.from_arrays([pa.array(rows[own][at]), pa.array(base + first, pa.int32()),
                                                  pa.array(base + last, pa.int32())], ["row", "start", "end"])

    return known.unionByName(streamed).repartition("shard", "task").sortWithinPartitions("shard", "task", "step").mapInArrow(
        run, "row long, start int, end int")


def _remove(docs: DataFrame, id_type: str) -> DataFrame:
    """Leave out the words in ``cuts``: ``id, n_words, n_removed, kept``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column(1)):
                words = split_words(part)
                cuts = batch.column(2).slice(first, len(part))
                base = np.repeat(words.offsets[:-1], np.diff(list_offsets(cuts)))
                begin, end = (base + cuts.flatten().field(i).to_numpy() for i in range(2))
                depth = np.zeros(len(words.ends), np.int64)
                np.add.at(depth, begin, 1)
                np.add.at(depth, end, -1)
                keep = np.cumsum(depth)[:-1] == 0
                left = np.diff(np.concatenate(([0], np.cumsum(keep)))[words.offsets])
                count = np.diff(words.offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), pa.array(count), pa.array(count - left),
                     words.joined(keep).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])

    return docs.mapInArrow(run, f"id {id_type}, n_words long, n_removed long, kept string")


def remove_repeated_phrases(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                            window: int = WINDOW_WORDS) -> DataFrame:
    """``id, n_words, n_removed, kept`` for every row: its text without words known from an earlier document.

    A word goes if any ``window`` consecutive words around it also stand in a
    document with a smaller id; what is left is joined by single spaces.  Ids
    are integers.  Rows with one id are one document to each other, so they
    remove nothing from one another; rows without id stay as they are and remove
    nothing elsewhere.  Null texts have no words.
    """
    spark = docs.sparkSession
    ship_code(spark)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    keyed = docs.select("id", F.xxhash64("id", "text").alias("row"), "text")
    known = keyed.filter(F.col("id").isNotNull() & F.col("text").isNotNull())
    common = spark.sparkContext.broadcast(common_slots(known))
    places = _phrases_of(known.select(F.col("id").cast("long"), "row", "text"), common, window)

    seeds = store(places.groupBy("seed").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter(
        F.col("first") < F.col("last")).select("seed"), new_output_dir(spark, "phrase-seeds"))
    shards = 1 + seeds.count() // SHARD_SEEDS
    wanted = places.join(seeds, "seed", "left_semi").groupBy("row").agg(F.collect_set(F.struct(
        F.pmod(F.hash("seed"), F.lit(shards)).alias("shard"), "start", "words")).alias("places"))
    phrases = store(_cut_phrases(known.select(F.col("id").cast("long"), "row", "text").join(wanted, "row").select(
        "id", "row", "text", "places")), new_output_dir(spark, "phrases"))
    found = store(phrases.groupBy("shard", "phrase").agg(F.min("id").alias("first"), F.max("id").alias("last")),
                        new_output_dir(spark, "phrases-distinct"))
    cuts = store(_locate(phrases, found, window), new_output_dir(spark, "phrase-cuts"))

    listed = cuts.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("cuts"))
    return _remove(keyed.join(listed, "row", "left").select(
        "id", "text", F.coalesce("cuts", F.array().cast("array<struct<start:int,end:int>>")).alias("cuts")),
        docs.schema["id"].dataType.simpleString())


def run_phrase_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents without the passages that an earlier document holds."""
    return remove_repeated_phrases(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
