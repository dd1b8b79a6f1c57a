"""Alignment of two tokenizers against their libraries' own output and plain loops."""

from __future__ import annotations

import base64
import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm import perfect_hash, token_alignment
from quarry.llm.bpe import byte_letters
from quarry.llm.library_tokens import tokenizer_file

#: Made up to hold white space of all kinds, special tokens as text and letters that sentencepiece changes.
TEXTS = [None, "", " ", "   ", "word", "two words", "two words", "a  b   c ", "line\r\n  next\tone\x0b", "<|endoftext|> <s></s> x",
         "naïve café 東京 の人", "no break 　wide  line \x85 next", "mark▁here", "zero\x00byte", "é ﬁ Å",
         "🙂🙂 🙂", "don't I'll we've", " leading", "trailing  ", "a" * 3000, "la la " * 2000, "x\x1c y\x1f z", "\n\n\n  \n a"]


def plain(texts: list[str | None]) -> list[tuple]:
    first = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    to_byte = {letter: value for value, letter in enumerate(byte_letters())}

    def ranges(pieces: list[tuple[int, bytes]]) -> list[tuple[int, int, int]]:
        out, at = [], 0
        for i, piece in pieces:
            out.append((i, at, at + len(piece)))
            at += len(piece)
        return out

    aligned = []
    for text in texts:
        a = [(i, bytes(to_byte[c] for c in first.id_to_token(i)))
             for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
              else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text or "")]
        whole = (" " + text).encode() if text else b""
        if not text or b"".join(p for _, p in a) != whole or b"".join(p for _, p in b) != whole:
            aligned.append(([], [], []))
            continue
        a, b = ranges(a), ranges(b)
        links, at = [], 0
        for i, begin, end in a:
            while b[at][2] <= begin:
                at += 1
            k = at
            while k < len(b) and b[k][1] < end:
                links.append((i, b[k][0]))
                k += 1
        aligned.append((a, b, links))
    counts = Counter(pair for _, _, links in aligned for pair in set(links))
    best = defaultdict(int)
    for (i, _), count in counts.items():
        best[i] = max(best[i], count)
    out = []
    for a, b, links in aligned:
        borders = sorted({end for *_, end in a} & {end for *_, end in b})
        groups, start = [], 0
        for border in borders:
            groups.append("|".join(",".join(str(i) for i, _, end in side if start < end <= border) for side in (a, b)))
            start = border
        out.append((len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[0]] for p in links),
                    sum(counts[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    return out


@pytest.fixture(scope="module")
def vocabularies() -> token_alignment.Vocabularies:
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as a, open(tokenizer_file("piece_bpe_32k.model"), "rb") as b:
        return token_alignment.Vocabularies(a.read(), base64.b64encode(b.read()).decode())


def test_alignment_equals_plain_loops(spark, vocabularies):
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(TEXTS)], "doc_id long, text string, row string")
    found = token_alignment.align_tokenizers(docs.repartition(3), vocabularies).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == plain(TEXTS)


def test_pairs_may_take_several_passes(spark, vocabularies, monkeypatch):
    monkeypatch.setattr(token_alignment, "SHARD_PAIRS", 40)
    monkeypatch.setattr(token_alignment, "PASS_PAIRS", 80)
    docs = spark.createDataFrame([(7, text) for text in TEXTS], "doc_id long, text string")
    found = [tuple(r)[1:] for r in token_alignment.align_tokenizers(docs, vocabularies).collect()]
    assert sorted(found) == sorted(plain(TEXTS))
    assert token_alignment.align_tokenizers(docs.limit(0), vocabularies).collect() == []


def test_numbers_have_no_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 50_000))
    shard = perfect_hash.shard_of(keys, 7)
    built = [perfect_hash.build_shard(keys[shard == s]) for s in range(7)]
    index = perfect_hash.PerfectHash.of(7, 0, [b[:2] for b in built])
    assert (np.concatenate([b[2] for b in built])[index.number(keys)] == keys.astype(np.uint64)).all()
    assert sorted(index.number(keys)) == list(range(len(keys)))
    rest = perfect_hash.PerfectHash.of(7, 5, [b[:2] for b in built[5:]])
    assert sorted(rest.number(keys[shard >= 5])) == list(range((shard >= 5).sum()))
    assert (rest.number(keys[shard < 5]) == -1).all()
