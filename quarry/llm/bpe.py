"""Byte-level BPE encoding and decoding in numpy.

All words of a batch lie in one flat array of symbols.  Each round looks up
every neighbouring pair in the sorted merge table by binary search, finds the
lowest rank in every word and merges all pairs of that rank, until no word has
a known pair left.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow_text import text_slices
from quarry.llm.library_tokens import tokenizer_file
from quarry.llm.units import UnitMemory
from quarry.llm.workers import ship_code
from quarry.sources.tables import read_table

#: How byte-level BPE splits text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary: itself if printable, else one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class ByteBpe:
    """A byte-level BPE vocabulary as sorted numpy tables."""

    def __init__(self, definition: str) -> None:
        """``definition`` is the text of a ``tokenizers`` JSON file."""
        model = json.loads(definition)
        vocabulary, merges = model["model"]["vocab"], model["model"]["merges"]
        letters = byte_letters()
        to_byte = {letter: value for value, letter in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        self._split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
                                    ) if self.special else None
        self.first_ids = np.array([vocabulary[letter] for letter in letters], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pairs, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        pieces = {i: bytes(to_byte[c] for c in piece) for piece, i in vocabulary.items()}
        #: Whether a piece holds the two bytes next to each other; where none does, no merge crosses.
        self.joined = np.zeros((256, 256), bool)
        for piece in pieces.values():
            own = np.frombuffer(piece, np.uint8)
            self.joined[own[:-1], own[1:]] = True
        pieces |= {i: content.encode() for content, i in self.special.items()}
        self.pieces = pa.array([pieces.get(i, b"") for i in range(max(pieces) + 1)], pa.binary())
        self.encode = UnitMemory(self._tokenize).encode

    _vocabularies: dict[str, ByteBpe] = {}

    @classmethod
    def of(cls, definition: str) -> ByteBpe:
        """This worker's tables for a vocabulary, built on first use."""
        if definition not in cls._vocabularies:
            cls._vocabularies[definition] = cls(definition)
        return cls._vocabularies[definition]

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to words laid end to end; returns the ids and each word's number of them."""
        word = np.repeat(np.arange(len(lengths)), lengths)
        done_ids, done_words = [], []
        while len(symbols):
            keys = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            known = (self.pairs[at] == keys) & (word[:-1] == word[1:])
            rank = np.full(len(symbols), NO_RANK)
            rank[:-1][known] = self.ranks[at[known]]
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            least = np.minimum.reduceat(rank, starts)
            count = np.diff(np.append(starts, len(word)))
            ended = np.repeat(least == NO_RANK, count)
            done_ids.append(symbols[ended])
            done_words.append(word[ended])
            chosen = np.flatnonzero((rank == np.repeat(least, count)) & ~ended)
            # Of overlapping pairs, as in "aaa", every second one counts from the left.
            run = np.flatnonzero(np.concatenate(([True], np.diff(chosen) > 1)))
            place = np.arange(len(chosen)) - np.repeat(run, np.diff(np.append(run, len(chosen)))) if len(chosen) else chosen
            chosen = chosen[place % 2 == 0]
            symbols[chosen] = self.merged[rank[chosen]]
            keep = ~ended
            keep[chosen + 1] = False
            symbols, word = symbols[keep], word[keep]
        ids, word = np.concatenate(done_ids or [symbols]), np.concatenate(done_words or [word])
        order = np.argsort(word, kind="stable")
        return ids[order], np.bincount(word, minlength=len(lengths))

    def _merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and each word's number of them.

        Words are cut where no merge can cross, so a very long one takes few rounds.
        """
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        cut = np.concatenate(([True], ~self.joined[data[:-1], data[1:]]))
        cut[ends[:-1]] = True
        starts = np.flatnonzero(cut)
        ids, counts = self._merge(self.first_ids[data], np.diff(np.append(starts, len(data))))
        return ids, np.add.reduceat(counts, np.searchsorted(starts, np.append(0, ends[:-1])))

    def _tokenize(self, units: list[str]) -> Iterator[list[int]]:
        """Ids of each unit; distinct words are merged together, once each."""
        column = pa.array(units, pa.string())
        single = pc.match_substring_regex(column, r"^ ?\pL+$").to_numpy(zero_copy_only=False)
        special = any(pc.any(pc.match_substring(column, content)).as_py() for content in self.special)
        words: list[list[str]] = []
        for unit, alone in zip(units, single.tolist(), strict=True):
            if alone:
                words.append([unit])
            elif special and self._split.search(unit):
                words.append([w for part in self._split.split(unit)
                              for w in ([part] if part in self.special else WORDS.findall(part))])
            else:
                words.append(WORDS.findall(unit))
        distinct = list({w for own in words for w in own if w not in self.special})
        ids, lengths = self._merge_words([w.encode() for w in distinct])
        flat, ends = ids.tolist(), np.cumsum(lengths).tolist()
        found = {w: flat[a:b] for w, a, b in zip(distinct, [0, *ends[:-1]], ends, strict=True)} if distinct else {}
        found |= {content: [own] for content, own in self.special.items()}
        for own in words:
            yield found[own[0]] if len(own) == 1 else [i for w in own for i in found[w]]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Text of every sequence of ids; broken UTF-8 becomes replacement characters."""
        pieces = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self.pieces.take(pa.array(ids)))
        return [b.decode("utf-8", "replace") for b in pc.binary_join(pieces, b"").to_numpy(zero_copy_only=False)]


def token_digests(docs: DataFrame, definition: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text: ``id, n_tokens, ids_sha256, decoded_sha256``.

    The digests are of the decimal ids joined by commas and of the decoded
    text.  Null texts count as empty; repeated rows each give a row.
    """
    spark = docs.sparkSession
    ship_code(spark)
    shared = spark.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.of(shared.value)
        numbers = pa.array([str(i) for i in range(len(bpe.pieces))])
        digest = lambda value: hashlib.sha256(value).hexdigest()
        for batch in batches:
            for first, part in text_slices(batch.column(1), 8 << 20):
                ids, offsets = bpe.encode(part)
                written = pc.binary_join(pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), numbers.take(pa.array(ids))), ",")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), pa.array(np.diff(offsets)),
                     pa.array([digest(w.encode()) for w in written.to_numpy(zero_copy_only=False)]),
                     pa.array([digest(t.encode()) for t in bpe.decode(ids, offsets)])],
                    ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_bpe_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document with a byte-level BPE vocabulary file."""
    with open(tokenizer or tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    return token_digests(read_table(spark, folder, "documents"), definition).withColumnRenamed("id", "doc_id")
