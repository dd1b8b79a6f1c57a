"""Periodic runs in texts: stretches of words that repeat themselves at once.

Two equal stretches of words, as long as they can get, are a maximal pair.  A
run of period p is a maximal pair p words apart whose stretches touch or
overlap, so pairs at a fitting distance are the runs, and nothing is extended.
Pairs come from the tree of LCP intervals over the sorted suffixes, walked
bottom-up: where the parts of an interval meet, places with different words to
their left form maximal pairs.

Sorting and LCPs are done in numpy for many texts at once.  Only places whose
next words occur again nearby enter the tree; others begin no pair.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow_text import ragged_take, text_slices
from quarry.llm.words import Words, mixed, sequence_hashes, split_words
from quarry.llm.workers import ship_code

MIN_WORDS = 12


class Suffixes:
    """Sorted suffixes of a sequence, with the ranks of all its stretches of 1, 2, 4, ... codes."""

    def __init__(self, codes: np.ndarray) -> None:
        """``codes`` are small numbers; the last of them occurs once."""
        self.ranks = [codes.astype(np.int32)]
        distinct = 0
        while len(codes) and distinct < len(codes):
            rank, step = self.ranks[-1].astype(np.int64), 1 << len(self.ranks) - 1
            key = rank << 32
            key[:-step] |= rank[step:] + 1
            order = np.argsort(key)
            key = key[order]
            new = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
            rank = np.empty(len(codes), np.int32)
            rank[order] = new
            self.ranks.append(rank)
            distinct = int(new[-1]) + 1

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal codes from ``a[i]`` and from ``b[i]`` on, for different places."""
        length = np.zeros(len(a), np.int64)
        end = len(self.ranks[0]) - 1
        for power in range(len(self.ranks) - 2, -1, -1):
            rank = self.ranks[power]
            same = rank[np.minimum(a + length, end)] == rank[np.minimum(b + length, end)]
            length += same.astype(np.int64) << power
        return length


def maximal_pairs(places: list[int], shared: list[int], left: list[int]) -> list[tuple[int, int, int]]:
    """Maximal pairs that touch or overlap, as (one place, other place, length).

    ``places`` are suffixes in sorted order, ``shared[i]`` is how far suffix
    ``i`` agrees with the one before it and ``left[i]`` the word before it.
    """
    pairs: list[tuple[int, int, int]] = []
    intervals: list[tuple[int, dict[int, list[int]]]] = []  # number of places, and these by the word to their left
    links: list[int] = []

    def join(length: int) -> None:
        small, large = intervals.pop(), intervals.pop()
        if small[0] > large[0]:
            small, large = large, small
        lists = large[1]
        for word, own in small[1].items():
            for other, theirs in lists.items():
                if other != word:
                    for place in own:
                        at = bisect_left(theirs, place - length)
                        while at < len(theirs) and theirs[at] <= place + length:
                            pairs.append((place, theirs[at], length))
                            at += 1
        for word, own in small[1].items():
            theirs = lists.get(word)
            if theirs is None:
                lists[word] = own
            elif theirs[-1] < own[0]:
                theirs += own
            else:
                for place in own:
                    insort(theirs, place)
        intervals.append((small[0] + large[0], lists))

    for place, length, word in zip(places, shared, left, strict=True):
        while len(intervals) > 1 and links[-1] >= length:
            join(links.pop())
        if not length:  # nothing in common with what came before
            intervals.clear()
            links.clear()
        else:
            links.append(length)
        intervals.append((1, {word: [place]}))
    while len(intervals) > 1:
        join(links.pop())
    return pairs


def _starts(flags: np.ndarray) -> np.ndarray:
    """Positions where sorted keys begin anew, given where neighbours differ."""
    return np.concatenate(([True], flags)) if len(flags) else np.ones(1, bool)


def find_runs(words: Words, min_words: int = MIN_WORDS) -> tuple[np.ndarray, ...]:
    """All runs of at least ``min_words`` words and two periods: text, start, length, period.

    They are ordered by text, start and period; the period is the smallest that a run has.
    """
    none = (np.zeros(0, np.int64),) * 4
    size = (min_words + 1) // 2  # a pair is at least this long: its length and its distance make up the run
    counts = np.diff(words.offsets)
    coded = words.column().dictionary_encode().indices.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(counts)), counts)
    if len(coded) < 2 * size:
        return none

    def repeats(codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places by their next words, and where these words differ from those of the place before."""
        keys = mixed(sequence_hashes(mixed(codes.astype(np.uint64)), size) + text[:len(codes) - size + 1].astype(np.uint64))
        order = np.argsort(keys, kind="stable")
        return order, _starts(keys[order][1:] != keys[order][:-1])

    order, fresh = repeats(coded, text)
    chosen = np.unique(text[order[~fresh]])  # texts in which some words occur again
    if not len(chosen):
        return none
    # These texts end to end, each with a code of its own after it, so that nothing equal reaches across texts.
    lengths = counts[chosen] + 1
    ends = np.cumsum(lengths)
    place = ragged_take(np.arange(len(coded) + 1), words.offsets[chosen], lengths)
    text = np.repeat(np.arange(len(chosen)), lengths)
    codes = text * (coded.max() + 2) + np.append(coded, 0)[place]
    codes[ends - 1] = (np.arange(len(chosen)) + 1) * (coded.max() + 2) - 1
    codes = np.unique(codes, return_inverse=True)[1]
    suffixes = Suffixes(codes)
    rank = suffixes.ranks[-1].astype(np.int64)
    by_rank = np.argsort(rank)
    agreed = np.concatenate(([0], suffixes.common(by_rank[:-1], by_rank[1:]), [0]))
    longest = np.empty(len(codes), np.int64)  # length of the longest stretch from a place on that occurs again
    longest[by_rank] = np.maximum(agreed[:-1], agreed[1:])

    order, fresh = repeats(codes, text)
    group = np.cumsum(fresh)
    reach = np.maximum.accumulate(group * (4 * len(codes)) + order + longest[order])
    apart = fresh.copy()
    apart[1:] |= (group * (4 * len(codes)) + order)[1:] > reach[:-1]  # too far from all before to touch one of them
    cluster = np.cumsum(apart)
    paired = np.bincount(cluster)[cluster] > 1
    order, cluster = order[paired], cluster[paired]
    if not len(order):
        return none
    sort = np.lexsort((rank[order], cluster))
    order, cluster = order[sort], cluster[sort]
    shared = np.concatenate(([0], suffixes.common(order[:-1], order[1:]) * (cluster[1:] == cluster[:-1])))
    before = np.where(order > 0, codes[order - 1], -1)
    pairs = np.array(maximal_pairs(order.tolist(), shared.tolist(), before.tolist()), np.int64).reshape(-1, 3)

    start, period = pairs[:, :2].min(axis=1), np.abs(pairs[:, 0] - pairs[:, 1])
    length = pairs[:, 2] + period
    long = length >= min_words
    start, period, length = start[long], period[long], length[long]
    sort = np.lexsort((period, length, start))
    start, period, length = start[sort], period[sort], length[sort]
    least = np.ones(len(start), bool)  # multiples of a period mark the same run
    least[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, period, length = start[least], period[least], length[least]
    sort = np.lexsort((period, start))
    start, period, length = start[sort], period[sort], length[sort]
    own = text[start]
    return chosen[own], start - (ends - lengths)[own], length, period


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``id, runs, kept`` for every row: its periodic runs, and its words with one period left of each run.

    ``runs`` lists ``start`` (a word's number from 0), ``length`` and smallest
    ``period`` by start and period.  Words covered by a run beyond its first
    period are left out of ``kept``; the others are joined by single spaces.
    Null texts have no words; repeated rows each give a row.
    """
    ship_code(docs.sparkSession)
    fields = ["start", "length", "period"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column(1)):
                words = split_words(part)
                of, start, length, period = find_runs(words, min_words)
                listed = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(of, np.arange(len(part) + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(v) for v in (start, length, period)], fields))
                depth = np.zeros(len(words.ends), np.int64)
                base = words.offsets[of] + start
                np.add.at(depth, base + period, 1)
                np.add.at(depth, base + length, -1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), listed,
                     words.joined(np.cumsum(depth)[:-1] == 0).cast(pa.string())], ["id", "runs", "kept"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, kept string")


def run_digests(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of runs, the longest one (first start, then least period on ties) and digests of runs and kept words."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return collapse_runs(docs, id_column, text).withColumn("best", best).select(
        "id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.col2")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.col3")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.col3")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"))
