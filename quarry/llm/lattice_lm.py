"""Probability of texts under a subword model, summed over all segmentations.

The pieces come from the vocabulary file of a public tokenizer, whose merge
ranks are the first scores; the words of the training texts then refine them.
A word is a first piece, which starts with a space, then further pieces until a
stop.  A word seen in training is also a piece as a whole, with its discounted
count.  So all ways to cut a text are the ways to cut each of its words, and its
probability is the product of its words' sums: every distinct word is scored
once, by a forward recursion in log space.

Training texts may come in classes, such as languages.  A text's own class is
never looked at: its probability is the sum over all classes, each weighing
words by how much likelier they are in it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow_text import list_offsets, text_slices
from quarry.llm.library_tokens import tokenizer_file
from quarry.llm.workers import ship_code
from quarry.session import new_output_dir
from quarry.sources.tables import materialize, read_table

ROUNDS = 3
#: The most frequent words are scored where the text is read; only the others are shuffled.
FREQUENT = 200_000
#: Classes with word counts of their own; texts of all others share one more.
CLASSES = 7
WORDS_AT_ONCE = 1 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a rank file in order of rank: white space only as a first space."""
    with open(path, "rb") as file:
        pieces = [base64.b64decode(line.split()[0]) for line in file if line.strip()]
    return [p for p in pieces if (p == b" " or len((b"x" + p[1:] + b"x").split()) == 1)
            and p not in (b"\t", b"\n", b"\x0b", b"\x0c", b"\r")]


class Lattice(NamedTuple):
    """Hashes of all beginnings of pieces, sorted, the number of the piece that each is, or -1, and the longest piece's bytes."""

    hashes: np.ndarray
    piece: np.ndarray
    longest: int

    @classmethod
    def of(cls, pieces: list[bytes]) -> Lattice:
        found: dict[int, int] = {}
        for number, piece in enumerate(pieces):
            value = 0
            for k, byte in enumerate(piece, 1):
                value = (value * int(FACTOR) + byte + 1) & 0xFFFFFFFFFFFFFFFF
                if k == len(piece):
                    found[value] = number
                else:
                    found.setdefault(value, -1)
        hashes = np.fromiter(found, np.uint64, len(found))
        order = np.argsort(hashes)
        return cls(hashes[order], np.fromiter(found.values(), np.int64, len(found))[order],
                   max(map(len, pieces)))

    def edges(self, data: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pieces that fit into words laid end to end, in an order in which sums can be passed on.

        Yields (state before, state after, piece); a word of n bytes has n + 1
        states, and no state comes twice in one step.
        """
        word = np.repeat(np.arange(len(lengths)), lengths)
        ends = np.cumsum(lengths)
        at, value = np.arange(len(data)), np.zeros(len(data), np.uint64)
        starts, sizes, pieces = [], [], []
        for size in range(1, self.longest + 1):
            inside = at + size <= ends[word[at]]
            at, value = at[inside], value[inside]
            value = value * FACTOR + data[at + size - 1] + np.uint64(1)
            row = np.minimum(np.searchsorted(self.hashes, value), len(self.hashes) - 1)
            known = self.hashes[row] == value
            at, value, row = at[known], value[known], self.piece[row[known]]
            whole = row >= 0
            starts.append(at[whole])
            sizes.append(np.full(whole.sum(), size))
            pieces.append(row[whole])
        start, size, piece = map(np.concatenate, (starts, sizes, pieces))
        step = (start + size - (ends - lengths)[word[start]]) * (self.longest + 1) + size
        order = np.argsort(step, kind="stable")
        start, size, piece, step = start[order], size[order], piece[order], step[order]
        state = start + word[start]
        cuts = np.flatnonzero(np.diff(step)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(step)], strict=True):
            if b > a:
                yield state[a:b], state[a:b] + size[a:b], piece[a:b]

    def sums(self, words: np.ndarray, scores: np.ndarray, count: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of every word over all its segmentations into pieces.

        With ``count`` also the expected number of uses of every piece in these words.
        """
        raw = [b" " + w for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        last = np.cumsum(lengths + 1) - 1
        edges = list(self.edges(data, lengths))
        forward = np.full(len(data) + len(raw), -np.inf)
        forward[last - lengths] = 0
        for before, after, piece in edges:
            forward[after] = np.logaddexp(forward[after], forward[before] + scores[piece])
        expected = np.zeros(len(scores))
        if count:
            backward = np.full(len(forward), -np.inf)
            backward[last] = 0
            for before, after, piece in reversed(edges):
                backward[before] = np.logaddexp(backward[before], backward[after] + scores[piece])
            word = np.repeat(np.arange(len(raw)), lengths + 1)
            for before, after, piece in edges:
                own = word[before]
                share = np.exp(forward[before] + scores[piece] + backward[after] - forward[last[own]])
                expected += np.bincount(piece, share, len(scores))
        return forward[last] + scores[-1], expected


def _by_length(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Rows of a batch of words, those of like length together and a bounded number of bytes at once."""
    lengths = pc.binary_length(batch.column(0)).to_numpy(zero_copy_only=False).astype(np.int64)
    order = np.argsort(lengths, kind="stable")
    group = np.cumsum(lengths[order] + 1) // WORDS_AT_ONCE
    yield from np.split(order, np.flatnonzero(np.diff(group)) + 1) if len(order) else ()


def count_words(docs: DataFrame, classes: int, text: str = "text") -> DataFrame:
    """All different words: ``word``, and ``n0``, ``n1`` ... with their number in the texts of each class.

    ``docs`` has a column ``class`` from 0 on; it is null for texts that do not count.
    """
    names = [f"n{k}" for k in range(classes)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = pc.fill_null(batch.column(1), -1).to_numpy()
            for first, part in text_slices(batch.column(0), 16 << 20):
                lists = pc.ascii_split_whitespace(pc.ascii_lower(part))
                coded = lists.flatten().dictionary_encode()
                code, size = coded.indices.to_numpy(), len(coded.dictionary)
                own = np.repeat(kind[first:first + len(part)], np.diff(list_offsets(lists)))
                times = [pa.array(np.bincount(code[own == k], minlength=size)) for k in range(classes)]
                yield pa.RecordBatch.from_arrays([coded.dictionary, *times], ["word", *names])

    return (docs.select(F.col(text).alias("text"), "class")
            .mapInArrow(run, "word string, " + ", ".join(f"{n} long" for n in names)).filter("word <> ''")
            .groupBy("word").agg(*(F.sum(n).alias(n) for n in names)))


def piece_scores(uses: np.ndarray, pieces: list[bytes]) -> np.ndarray:
    """Natural log probabilities from uses: first pieces add up to 1, and so do further pieces with the stop, which is last."""
    first = np.array([*(p[:1] == b" " for p in pieces), False])
    return np.log(uses / np.where(first, uses[first].sum(), uses[~first].sum()))


def fit_pieces(counts: DataFrame, pieces: list[bytes], rounds: int = ROUNDS) -> np.ndarray:
    """Scores of the pieces and the stop, from the ranks and then by expectation maximization.

    Every different training word counts once, as the pieces are there for
    words not seen before.  Every piece keeps a tenth of a use beside the expected ones.
    """
    spark = counts.sparkSession
    scores = piece_scores(1 / np.append(np.arange(len(pieces)) + 10.0, 10.0), pieces)
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast((pieces, scores))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own_pieces, own_scores = shared.value
            lattice, total = Lattice.of(own_pieces), np.zeros(len(own_scores))
            for batch in batches:
                words = batch.column(0).cast(pa.binary()).to_numpy(zero_copy_only=False)
                for rows in _by_length(batch):
                    total += lattice.sums(words[rows], own_scores, count=True)[1]
                total[-1] += len(batch)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["piece", "uses"])

        rows = (counts.filter("times > 0").select("word").mapInArrow(run, "piece long, uses double")
                .groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow())
        uses = np.full(len(pieces) + 1, 0.1)
        uses[rows["piece"].to_numpy()] += rows["uses"].to_numpy()
        scores = piece_scores(uses, pieces)
    return scores


def classify(docs: DataFrame, training: Column, group: Column | None, most: int = CLASSES) -> tuple[DataFrame, int]:
    """Add ``class``: the number of a training text's group by size, null for other texts; and the number of classes."""
    group = F.lit("") if group is None else F.coalesce(group.cast("string"), F.lit(""))
    sizes = (docs.filter(training).groupBy(group.alias("name")).count()
             .orderBy(F.desc("count"), "name").limit(most).collect())
    number = F.lit(len(sizes))
    for k, row in enumerate(sizes):
        number = F.when(group == row["name"], k).otherwise(number)
    return docs.withColumn("class", F.when(training, number).cast("int")), len(sizes) + 1


def score_texts(docs: DataFrame, training: Column, pieces: list[bytes], id_column: str = "doc_id",
                text: str = "text", group: Column | None = None) -> DataFrame:
    """Log10 probability of every text, learned from the rows where ``training`` holds.

    Texts are lower-cased (A-Z) and cut at ASCII white space; an end follows the
    last word.  ``group`` names the class of training texts.  Returns ``id,
    n_tokens, n_known, train_tokens, base_score, score``, where ``base_score``
    is a word unigram model with one added to every count.  Null texts are
    empty; rows that share an id are scored as one text.
    """
    spark = docs.sparkSession
    ship_code(spark)
    docs, classes = classify(docs.select(
        F.col(id_column).alias("id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"),
        (F.lit("") if group is None else group).alias("group")), F.col("training"), F.col("group"))
    names, odds = [f"n{k}" for k in range(classes)], [f"odds{k}" for k in range(classes)]
    counts = materialize(count_words(docs, classes), new_output_dir(spark, "word-counts"))
    counts = counts.withColumn("times", sum((F.col(n) for n in names[1:]), F.col(names[0])))
    ends = docs.filter("training").count()
    tokens, different, once, twice, *sizes = counts.filter("times > 0").agg(
        F.coalesce(F.sum("times"), F.lit(0)), F.count("*"), F.count_if(F.col("times") == 1),
        F.count_if(F.col("times") == 2), *(F.coalesce(F.sum(n), F.lit(0)) for n in names)).first()
    total, slots = tokens + ends, tokens + ends + different + (ends > 0) + 1
    share = (np.array(sizes) + 1) / (tokens + classes)
    # What every seen word gives up for words not seen, estimated from the words seen once and twice.
    discount = (once + 1) / (once + 2 * twice + 2)
    shared = spark.sparkContext.broadcast((pieces, fit_pieces(counts, pieces)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_pieces, own_scores = shared.value
        lattice = Lattice.of(own_pieces)
        for batch in batches:
            words = batch.column(0).cast(pa.binary()).to_numpy(zero_copy_only=False)
            found = np.empty(len(batch))
            for rows in _by_length(batch):
                found[rows] = lattice.sums(words[rows], own_scores)[0]
            times = batch.column("times").to_numpy()
            # A tenth of a word more keeps the pieces' share above zero even without training texts.
            whole = np.maximum(times - discount, 0) / (total + 0.1)
            model = np.logaddexp(np.log(np.maximum(whole, 1e-300)),
                                 found + np.log((discount * different + 0.1) / (total + 0.1)))
            # How much likelier the word is in each class than overall; 1 for words not seen.
            likelier = [np.log10((batch.column(n).to_numpy() + s) / (times + 1) / s) for n, s in zip(names, share, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(times), pa.array(np.log10((times + 1) / slots)),
                 pa.array(model / np.log(10)), *map(pa.array, likelier)], ["word", "times", "base", "model", *odds])

    doubles = ", ".join(f"{c} double" for c in ("base", "model", *odds))
    table = materialize(counts.mapInArrow(run, f"word string, times long, {doubles}"), new_output_dir(spark, "word-scores"))
    frequent = spark.sparkContext.broadcast(
        table.orderBy(F.desc("times"), "word").limit(FREQUENT).toArrow().combine_chunks())
    end_base, end_model = float(np.log10((ends + 1) / slots)), float(np.log10(max(ends, 0.1) / (total + 0.1)))
    sums = ["sum_base", "sum_model", *(f"sum_{c}" for c in odds)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per document with the sums of its frequent words, and one per other word in it."""
        known = frequent.value
        values = [np.append(known[c].to_numpy(), 0) for c in ("times", "base", "model", *odds)]
        frequent_words = pa.array(known["word"].to_pylist(), pa.string())
        for batch in batches:
            for first, part in text_slices(batch.column(1), 16 << 20):
                lists = pc.ascii_split_whitespace(pc.ascii_lower(part))
                coded = lists.flatten().dictionary_encode()
                words, code = coded.dictionary, coded.indices.to_numpy()
                document = np.repeat(np.arange(len(part)), np.diff(list_offsets(lists)))
                real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)[code]
                code, document = code[real], document[real]
                last = len(frequent_words)
                place = pc.fill_null(pc.index_in(words, frequent_words), last).to_numpy()[code]
                seen, *totals = [np.bincount(document, v[place], len(part)) for v in (values[0] > 0, *values[1:])]
                rare, size = place == last, max(len(words), 1)
                pair, often = np.unique(document[rare] * size + code[rare], return_counts=True)
                none, zero = np.zeros(len(pair), np.int64), np.zeros(len(pair))
                ids = batch.column(0).slice(first, len(part))
                # A text's own row joins no word; its key keeps such rows spread over all tasks.
                own = pc.binary_join_element_wise("", ids.cast(pa.string()), " ")
                columns = [np.concatenate(c) for c in (
                    (np.zeros(len(part), np.int64), often), (np.bincount(document, minlength=len(part)) + 1, none),
                    (seen.astype(np.int64) + (ends > 0), none), (totals[0] + end_base, zero),
                    (totals[1] + end_model, zero), *((t, zero) for t in totals[2:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([ids, ids.take(pa.array(pair // size))]),
                     pa.concat_arrays([own, words.take(pa.array(pair % size))]), *map(pa.array, columns)],
                    ["id", "word", "often", "n_tokens", "n_known", *sums])

    kind = docs.schema["id"].dataType.simpleString()
    parts = docs.select("id", "text").mapInArrow(
        read, f"id {kind}, word string, often long, n_tokens long, n_known long, " + ", ".join(f"{c} double" for c in sums))
    often, zero = F.col("often"), F.lit(0)
    scored = parts.join(table, "word", "left").groupBy("id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("times") > 0, often).otherwise(zero)).alias("n_known"),
        *(F.sum(F.col(c) + often * F.coalesce(c.removeprefix("sum_"), zero)).alias(c) for c in sums))
    # Each class's word probabilities are divided by their sum, so that they add up to 1.
    # Words not seen in training are as likely in one class as in another.
    natural = float(np.log(10))
    seen = table.filter("times > 0").withColumn("probability", F.exp(F.col("model") * natural))
    masses = [1 + extra for extra in seen.agg(*(F.coalesce(F.sum(
        F.col("probability") * (F.exp(F.col(c) * natural) - 1)), F.lit(0.0)) for c in odds)).first()]
    weighed = [F.col(f"sum_{c}") + float(np.log10(s)) - F.col("n_tokens") * float(np.log10(mass))
               for c, s, mass in zip(odds, share, masses, strict=True)]
    best = F.array_max(F.array(*weighed))
    all_classes = best + F.log10(sum((F.pow(F.lit(10.0), w - best) for w in weighed), F.lit(0.0)))
    return scored.select("id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         F.col("sum_base").alias("base_score"), (F.col("sum_model") + all_classes).alias("score"))


def _held_out(id_column: str = "doc_id") -> Column:
    return F.crc32(F.col(id_column).cast("string")) % 7 == 2


def run_language_model_scores(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Log probability of every document; a seventh of the ids is held out from training."""
    pieces = read_pieces(tokenizer or tokenizer_file("byte_bpe_50k.tiktoken"))
    scored = score_texts(read_table(spark, folder, "documents"), ~_held_out(), pieces, group=F.col("lang"))
    return scored.select(F.col("id").alias("doc_id"), _held_out("id").alias("held_out"),
                         *(c for c in scored.columns if c != "id"))
