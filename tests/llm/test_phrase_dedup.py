"""Removal of repeated passages against a plain count of all windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from quarry.llm import phrase_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def kept_words(rows: list[tuple[int | None, str | None]], window: int) -> list[tuple[int, int, str]]:
    words = [WORD.findall(text or "") for _, text in rows]
    first: dict[tuple, int] = {}
    for (doc, _), own in zip(rows, words, strict=True):
        for at in range(len(own) - window + 1) if doc is not None else ():
            key = tuple(own[at:at + window])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for (doc, _), own in zip(rows, words, strict=True):
        gone = set()
        for at in range(len(own) - window + 1) if doc is not None else ():
            if first[tuple(own[at:at + window])] < doc:
                gone.update(range(at, at + window))
        out.append((len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return out


def removed(spark, rows, **options) -> list[tuple]:
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return [tuple(r) for r in phrase_dedup.remove_repeated_phrases(docs, **options).collect()]


def test_removal_equals_a_count_of_all_windows(spark):
    chance = random.Random(5)
    passages = [" ".join(chance.choice("ab cd é 中文 e, f") for _ in range(chance.randint(10, 60))) for _ in range(8)]
    rows = []
    for doc in range(60):
        parts = [chance.choice(passages) if chance.random() < .5 else
                 " ".join(str(chance.randint(0, 400)) for _ in range(chance.randint(0, 30))) for _ in range(4)]
        rows.append((doc, chance.choice([" ", "\n", "\t \r\n"]).join(parts)))
    long = " ".join(str(i % 977) for i in range(60_000))
    odd = [(None, passages[0]), (70, None), (71, ""), (72, " \n "), (73, "one"), (74, "x " * 50), (75, "x " * 70),
           (76, long), (77, long + " end"), (78, passages[1]), (78, passages[1]), (78, passages[2] + " other"), (-3, passages[3]),
           (79, " ".join(long.split()[500:513])), (80, " ".join(long.split()[500:512])), (81, " ".join(passages[4].split()))]
    rows += odd
    want = sorted((doc is not None, doc or 0, *own) for (doc, _), own in zip(rows, kept_words(rows, 13), strict=True))
    assert sorted((r[0] is not None, r[0] or 0, *r[1:]) for r in removed(spark, rows)) == want


def test_short_windows_and_empty_tables(spark):
    rows = [(1, "a b c d"), (2, "z b c d"), (3, "b c"), (4, "c d b c d")]
    assert sorted(removed(spark, rows, window=3)) == [(1, 4, 0, "a b c d"), (2, 4, 3, "z"), (3, 2, 0, "b c"), (4, 5, 3, "c d")]
    assert removed(spark, []) == []


def test_automaton_joins_windows_and_tells_documents_apart():
    automaton = phrase_dedup.PhraseAutomaton(pa.array(["a b c d", "b c d e"]), np.array([1, 2]), np.array([1, 2]), 3)
    found = automaton.locate(pa.array(["b c", "x a b c d b c d", "b c d"]), np.array([5, 5, 1]))
    assert [part.tolist() for part in found] == [[1], [2], [8]]
