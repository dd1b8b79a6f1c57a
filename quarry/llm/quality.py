"""Document quality scores from random-indexing word vectors and a small network.

Every word is split into a core (its letters and digits, lower case) and a mark
(its case pattern and punctuation); both are hashed into a fixed number of
buckets.  Each bucket owns a sparse random index vector, and its word vector is
the sum of the index vectors seen around it anywhere in the corpus.  A document
is the mean and the spread of its word vectors.  A two-layer network trained on
labelled documents turns that into a probability, calibrated with a temperature.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow_text import list_offsets, text_slices
from quarry.llm.workers import ship_code
from quarry.sources.tables import read_table

CORES, MARKS = 28_672, 4_096
DIMENSIONS, NONZERO, WINDOW = 32, 4, 2
#: Labelled documents used to fit the network, at most.
MAX_LABELLED = 20_000
THRESHOLD = 0.7
#: Words of a document whose vectors are in memory at a time.
WORDS_AT_ONCE = 1 << 16


class QualityModel(NamedTuple):
    """Word vectors, feature scaling, network weights and temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float


def _buckets(words: pa.Array, first: int, count: int) -> np.ndarray:
    """Hash each string of a column into ``count`` buckets from ``first`` on."""
    coded = words.dictionary_encode()
    hashed = np.fromiter(map(zlib.crc32, coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)),
                         dtype=np.int64, count=len(coded.dictionary))
    return (first + hashed % count).astype(np.uint16)[coded.indices.to_numpy()]


def word_buckets(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Core bucket and mark bucket of every word, and the documents' offsets into them."""
    lists = pc.ascii_split_whitespace(text)
    offsets = list_offsets(lists)
    coded = lists.flatten().dictionary_encode()
    words = coded.dictionary
    core = pc.utf8_lower(pc.replace_substring_regex(words, r"[^\pL\pN]+", ""))
    mark = words
    for pattern, letter in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), (r"\pN+", "0")):
        mark = pc.replace_substring_regex(mark, pattern, letter)
    index = coded.indices.to_numpy()
    return _buckets(core, 0, CORES)[index], _buckets(mark, CORES, MARKS)[index], offsets


def index_vectors(seed: int = 7) -> np.ndarray:
    """A sparse vector of +1 and -1 for every bucket, the same in every process."""
    rng = np.random.default_rng(seed)
    vectors = np.zeros((CORES + MARKS, DIMENSIONS), np.int32)
    places = rng.random(vectors.shape).argsort(axis=1)[:, :NONZERO]
    np.put_along_axis(vectors, places, rng.choice(np.array([-1, 1], np.int32), places.shape), axis=1)
    return vectors


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = np.vstack([index_vectors(), np.zeros((1, DIMENSIONS))]).T.copy()
    gap = CORES + MARKS
    total = np.zeros(index.shape)
    for batch in batches:
        for _, text in text_slices(batch.column(0)):
            core, mark, offsets = word_buckets(text)
            # A gap after every document keeps windows from reaching into the next one.
            place = np.arange(len(core)) + WINDOW * np.repeat(np.arange(len(text)), np.diff(offsets))
            buckets = np.full((2, len(core) + WINDOW * len(text)), gap)
            buckets[0, place], buckets[1, place] = core, mark
            for row, sums in zip(index, total, strict=True):
                own = row[buckets[0]] + row[buckets[1]]
                around = own.copy()
                for step in range(1, WINDOW + 1):
                    around[step:] += own[:-step]
                    around[:-step] += own[step:]
                for found in buckets:
                    sums += np.bincount(found, around, gap + 1)
    total = total[:, :gap].astype(np.int64)
    seen = np.flatnonzero(total.any(axis=0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen), *(pa.array(sums[seen]) for sums in total)],
        ["bucket", *(f"d{k}" for k in range(DIMENSIONS))])


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Word vectors learned from every text; the table has a fixed size whatever the corpus holds."""
    names = [f"d{k}" for k in range(DIMENSIONS)]
    rows = (docs.select(F.col(text).alias("text"))
            .mapInArrow(_context_sums, "bucket long, " + ", ".join(f"{n} long" for n in names))
            .groupBy("bucket").agg(*(F.sum(n).alias(n) for n in names)).toArrow())
    vectors = np.zeros((CORES + MARKS, DIMENSIONS), np.float32)
    sums = np.stack([rows[n].to_numpy() for n in names], axis=1).astype(np.float64)
    length = np.linalg.norm(sums, axis=1, keepdims=True)
    vectors[rows["bucket"].to_numpy()] = sums / np.maximum(length, 1)
    return vectors


def pooled(text: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row per document: mean and standard deviation of its core vectors and of its mark vectors.

    A document without words gets zeros.
    """
    out = np.zeros((len(text), 4 * DIMENSIONS), np.float32)
    with_squares = np.hstack([vectors, vectors**2])
    for first, part in text_slices(text, 2 << 20):
        core, mark, offsets = word_buckets(part)
        for buckets, at in ((core, 0), (mark, 2 * DIMENSIONS)):
            for k in np.flatnonzero(np.diff(offsets)):
                own = buckets[offsets[k]:offsets[k + 1]]
                # The vectors of a word are far larger than the word, so only so many are laid out at a time.
                sums = sum(np.ones(len(words), np.float32) @ np.take(with_squares, words, axis=0, mode="clip")
                           for words in (own[n:n + WORDS_AT_ONCE] for n in range(0, len(own), WORDS_AT_ONCE)))
                mean, square = np.split(sums / len(own), 2)
                out[first + k, at:at + DIMENSIONS] = mean
                out[first + k, at + DIMENSIONS:at + 2 * DIMENSIONS] = np.sqrt(np.maximum(square - mean**2, 0))
    return out


def _logits(model: QualityModel, features: np.ndarray) -> np.ndarray:
    hidden = np.tanh((features - model.mean) / model.scale @ model.hidden + model.hidden_bias)
    return hidden @ model.out + model.out_bias


def probabilities(model: QualityModel, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_logits(model, features) / model.temperature, -500, 500)))


def fit(vectors: np.ndarray, features: np.ndarray, labels: np.ndarray,
        width: int = 32, steps: int = 600, rate: float = 0.01, decay: float = 1e-3) -> QualityModel:
    """Train the network on four fifths of the rows and its temperature on the rest.

    With fewer than two classes the model gives every text the share of label 1 (0.5 without rows).
    """
    size = 4 * DIMENSIONS
    rng = np.random.default_rng(11)
    if len(np.unique(labels)) < 2:
        share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3)) if len(labels) else 0.5
        return QualityModel(vectors, np.zeros(size), np.ones(size), np.zeros((size, 1)), np.zeros(1),
                            np.zeros(1), float(np.log(share / (1 - share))), 1.0)
    order = rng.permutation(len(labels))
    held, used = order[: len(order) // 5], order[len(order) // 5:]
    mean, scale = features[used].mean(axis=0), features[used].std(axis=0) + 1e-3
    x, y = (features[used] - mean) / scale, labels[used].astype(np.float64)
    weights = [rng.normal(0, size**-0.5, (size, width)), np.zeros(width), rng.normal(0, width**-0.5, width), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(y), min(len(y), 1024))
        a, b = x[rows], y[rows]
        h = np.tanh(a @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-np.clip(h @ weights[2] + weights[3], -500, 500))) - b) / len(b)
        back = np.outer(error, weights[2]) * (1 - h * h)
        for k, gradient in enumerate((a.T @ back + decay * weights[0], back.sum(axis=0),
                                      h.T @ error + decay * weights[2], np.array([error.sum()]))):
            first[k] = 0.9 * first[k] + 0.1 * gradient
            second[k] = 0.999 * second[k] + 0.001 * gradient**2
            weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    model = QualityModel(vectors, mean, scale, *weights[:3], float(weights[3][0]), 1.0)
    if not len(held):
        return model
    logits, truth = _logits(model, features[held]), labels[held]
    choices = np.geomspace(0.5, 8, 60)
    loss = [np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() for t in choices]
    return model._replace(temperature=float(choices[int(np.argmin(loss))]))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
          label: str = "quality", max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn word vectors from all of ``docs`` and the network from labelled ones.

    At most ``max_labelled`` labelled documents are used, those whose ids hash
    lowest.  Null labels and labels without a document are ignored.
    """
    ship_code(docs.sparkSession)
    vectors = word_vectors(docs, text)
    chosen = (labels.filter(F.col(label).isNotNull())
              .select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    table = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.arrow_udf("binary")
    def features(column: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in pooled(column, table.value)], pa.binary())

    rows = (docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
            .join(F.broadcast(chosen), "id").select("id", "label", features("text").alias("features"))
            .toArrow().sort_by("id"))
    data = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(-1, 4 * DIMENSIONS)
    return fit(vectors, data, rows["label"].to_numpy())


def quality_score(spark: SparkSession, model: QualityModel, text: Column | str) -> Column:
    """Probability that a text is good; null and empty texts are scored like texts without words."""
    ship_code(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(probabilities(shared.value, pooled(column, shared.value.vectors)).astype(np.float64))

    return score(text)


def _held_out(id_column: str = "doc_id") -> Column:
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a quarter of the ids is held out from training."""
    docs = read_table(spark, folder, "documents")
    model = train(docs, read_table(spark, folder, "labels").filter(~_held_out()))
    return (docs.select("doc_id", _held_out().alias("held_out"), quality_score(spark, model, "text").alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents whose quality score is below the threshold; columns stay as they are."""
    model = train(docs, read_table(spark, folder, "labels"))
    return docs.filter(quality_score(spark, model, "text") >= THRESHOLD)
