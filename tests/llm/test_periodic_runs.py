"""Periodic runs against a plain search over all periods."""

from __future__ import annotations

import random

import pyarrow as pa

from quarry.llm.periodic_runs import collapse_runs, find_runs
from quarry.llm.words import split_words


def plain_runs(words: list[str], least: int = 12) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - at >= max(period, least - period):
                found.setdefault((at, end + period - at), period)
            at = max(end, at + 1)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def repeating(chance: random.Random) -> list[str]:
    letters, words = "abcdefghijklmnopqrstuvwxyzäöü"[:chance.choice([1, 2, 2, 3, 29])], []
    while len(words) < chance.randint(0, 80):
        words += [chance.choice(letters) for _ in range(chance.randint(1, 12))] * chance.choice([1, 1, 2, 3, 5])
    return words


def test_runs_equal_a_search_over_all_periods():
    chance = random.Random(3)
    for least in (12, 5, 2):
        for _ in range(300):
            texts = [repeating(chance) for _ in range(chance.randint(1, 5))]
            found = [[] for _ in texts]
            for text, *run in zip(*(v.tolist() for v in find_runs(split_words(pa.array(map(" ".join, texts))), least)), strict=True):
                found[text].append(tuple(run))
            assert found == [plain_runs(t, least) for t in texts]


def test_long_texts_of_few_words():
    for text, period in (("a " * 60_000, 1), ("b c d " * 30_000, 3), (" ".join(str(i % 5000) for i in range(90_000)), 5000)):
        _, start, length, found = find_runs(split_words(pa.array([text])))
        assert (start.tolist(), length.tolist(), found.tolist()) == ([0], [len(text.split())], [period])


def test_collapsing_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "x " * 12 + "y"), (3, "x " * 12 + "y"), (None, "a\tb\n" * 6 + "c"), (4, "x " * 11)]
    docs = spark.createDataFrame([(*r, "runs") for r in rows], "doc_id long, text string, runs string")
    found = {(r.id, r.kept, tuple(map(tuple, r.runs))) for r in collapse_runs(docs.repartition(2)).collect()}
    assert found == {(1, "", ()), (2, "", ()), (3, "x y", ((0, 12, 1),)), (None, "a b c", ((0, 12, 2),)),
                     (4, " ".join("x" * 11), ())}
    assert collapse_runs(docs).count() == 6
    assert collapse_runs(docs.limit(0)).collect() == []
