"""Store token ids compactly, with access to single documents.

Every document's ids are compressed on their own, against one zstandard
dictionary that all share, so short documents compress well and any of them can
be read alone.  Compressed documents are gathered into segments.  A segment
holds the hash of its dictionary, its documents' ids, token counts and ends in
the data.  Segments are rows of Parquet files, which Spark writes to any store
and completes even when executors are lost.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.arrow_text import text_slices
from quarry.llm.library_tokens import LibraryEncoder, tokenizer_file
from quarry.llm.workers import ship_code
from quarry.session import new_output_dir
from quarry.sources.tables import read_table

END_ID = 0
SEGMENT_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
#: The dictionary is trained on at most so many documents of at most so many characters.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 2_000, 10_000
SEGMENT = ("file_no long, tokens_before long, dictionary_sha256 string, doc_ids array<long>, "
           "n_tokens array<long>, ends array<long>, data binary")


def _stored(ids: np.ndarray, width: int) -> bytes:
    return ids.astype(f"<u{width}").tobytes()


def largest_id(definition: str) -> int:
    """The largest id of a vocabulary, special tokens included."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_str(definition).get_vocab(with_added_tokens=True).values())


def train_dictionary(docs: DataFrame, definition: str, width: int) -> bytes:
    """A zstandard dictionary from the token arrays of a bounded sample, those whose ids hash lowest."""
    import zstandard

    chosen = (docs.filter(F.length("text").between(1, SAMPLE_CHARACTERS))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).select("text").toArrow())
    samples = []
    for _, part in text_slices(chosen["text"]):
        ids, offsets = LibraryEncoder.of(definition).encode(part)
        samples += [_stored(ids[a:b], width) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little text to learn from: use it as it is
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_token_files(docs: DataFrame, definition: str, path: str, id_column: str = "doc_id", text: str = "text",
                      end_id: int = END_ID) -> None:
    """Tokenize every text and write segments in ascending id order to ``path``.

    An id takes two bytes, or four where the vocabulary needs them.  Null texts count as empty and are
    just the end id.  ``path`` gets two folders, ``dictionary`` and ``segments``.
    """
    spark = docs.sparkSession
    ship_code(spark)
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
    width = 2 if max(end_id, largest_id(definition)) < 1 << 16 else 4
    dictionary = train_dictionary(docs, definition, width)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary), width)], "sha256 string, data binary, width int").coalesce(
        1).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast((definition, dictionary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        encoder = LibraryEncoder.of(shared.value[0])
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(shared.value[1]))
        file_no, before = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        counts: list[int] = []
        frames: list[bytes] = []

        def segment() -> pa.RecordBatch:
            ends = np.cumsum(list(map(len, frames)))
            values = [[file_no], [before], [digest], [doc_ids], [counts], [ends.tolist()], [b"".join(frames)]]
            kinds = [pa.int64(), pa.int64(), pa.string(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(values, kinds, strict=True)],
                ["file_no", "tokens_before", "dictionary_sha256", "doc_ids", "n_tokens", "ends", "data"])

        size = 0
        for batch in batches:
            for first, part in text_slices(batch.column(1), 8 << 20):
                ids, offsets = encoder.encode(part)
                for k, doc_id in enumerate(batch.column(0).slice(first, len(part)).to_pylist()):
                    own = np.append(ids[offsets[k]:offsets[k + 1]], end_id)
                    frames.append(compressor.compress(_stored(own, width)))
                    doc_ids.append(doc_id)
                    counts.append(len(own))
                    size += len(frames[-1])
                    if size >= SEGMENT_BYTES:
                        yield segment()
                        before += sum(counts)
                        doc_ids, counts, frames, size = [], [], [], 0
        if frames:
            yield segment()

    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, SEGMENT)
     .write.parquet(f"{path}/segments"))


def read_document(segment: dict, place: int, dictionary: bytes, width: int = 2) -> np.ndarray:
    """Token ids of one document of a segment, without reading the others."""
    import zstandard

    if segment["dictionary_sha256"] != hashlib.sha256(dictionary).hexdigest():
        raise ValueError("the segment was written with another dictionary")
    start = segment["ends"][place - 1] if place else 0
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    data = memoryview(segment["data"])[start:segment["ends"][place]]
    return np.frombuffer(decompressor.decompress(data), f"<u{width}").astype("<u4")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: ``doc_id, start, n_tokens, ids_crc32`` per document.

    ``start`` counts the ids of all documents before this one in the whole set.
    """
    ship_code(spark)
    stored = spark.read.parquet(f"{path}/dictionary").first()
    shared = spark.sparkContext.broadcast((stored["sha256"], bytes(stored["data"]), stored["width"]))
    segments = spark.read.schema(SEGMENT).parquet(f"{path}/segments")
    tokens = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    # One row per file, so the running total over all files is a small window.
    files = segments.select("file_no", tokens.alias("tokens")).groupBy("file_no").agg(F.sum("tokens").alias("tokens"))
    first = F.sum("tokens").over(Window.orderBy("file_no")) - F.col("tokens")
    files = files.select("file_no", first.alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        digest, dictionary, width = shared.value
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for row in range(len(batch)):
                segment = {name: batch.column(name)[row] for name in batch.schema.names}
                if segment["dictionary_sha256"].as_py() != digest:
                    raise ValueError("a segment was written with another dictionary")
                data = memoryview(segment["data"].as_buffer())
                ends = segment["ends"].values.to_numpy()
                sums, counts = [], []
                for start, end in zip([0, *ends[:-1]], ends, strict=True):
                    ids = np.frombuffer(decompressor.decompress(data[start:end]), f"<u{width}").astype("<u4")
                    sums.append(zlib.crc32(ids))
                    counts.append(len(ids))
                starts = segment["start"].as_py() + np.cumsum(counts) - counts
                yield pa.RecordBatch.from_arrays(
                    [segment["doc_ids"].values, pa.array(starts), pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (segments.join(F.broadcast(files), "file_no")
            .select("dictionary_sha256", "doc_ids", "ends", "data", (F.col("first") + F.col("tokens_before")).alias("start"))
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def run_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files in the shared folder, and read them back."""
    with open(tokenizer or tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = new_output_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), definition, path)
    return token_index(spark, path)
