"""Text operators against plain implementations, on small texts made up for the tests."""

from __future__ import annotations

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from quarry.llm import (
    bpe, lattice_lm, library_tokens, line_dedup, packing, personal_data, quality, simhash, token_files, units)
from quarry.llm.library_tokens import tokenizer_file
from quarry.session import new_output_dir

ODD = ["", "  ", "a", "<|endoftext|>x", "don't  stop\n\n now\t!", "é日本​\x85Σ", "aaaa" * 500, "the cat " * 3000]


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["river", "stone", "light", "green", "walks", "seven", "over", "under", "field"])
                    + str(rng.randrange(30)) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with nulls, odd characters and repeated rows, and columns named like those of the operators."""
    texts = [*ODD, None, *(words(k, 40 + k) for k in range(20)), words(3, 43)]
    return spark.createDataFrame([(k, t, "x", k) for k, t in enumerate(texts)],
                                 "doc_id long, text string, rank string, length long").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def definition(name: str) -> str:
    with open(tokenizer_file(name), encoding="utf-8") as file:
        return file.read()


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_bpe_equals_the_library(docs, empty):
    import hashlib

    own, library = definition("byte_bpe_50k.json"), Tokenizer.from_str(definition("byte_bpe_50k.json"))
    got = by_id(bpe.token_digests(docs, own), "id")
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert got[row.doc_id].n_tokens == len(ids)
        assert got[row.doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        text = library.decode(ids, skip_special_tokens=False)
        assert got[row.doc_id].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert bpe.token_digests(empty, own).count() == 0


def test_very_long_words_equal_the_library():
    own = definition("byte_bpe_50k.json")
    rng = random.Random(5)
    letters = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=100_000))
    texts = [letters, "日本語のとても長い文章" * 3000, words(9, 4000).replace(" ", ""), "-" * 50_000]
    ids, offsets = bpe.ByteBpe.of(own).encode(pa.array(texts))
    library = Tokenizer.from_str(own)
    for text, a, b in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids


def test_a_full_memory_keeps_the_units_at_hand(monkeypatch):
    import pyarrow as pa

    asked = []
    monkeypatch.setattr(units, "REMEMBERED", 4)
    memory = units.UnitMemory(lambda new: asked.append(list(new)) or [[len(u)] for u in new])
    for text, ids in (("a bb ccc", [1, 3, 4]), ("a bb dddd eeeee", [1, 3, 5, 6]), ("eeeee ccc a", [5, 4, 2])):
        assert memory.encode(pa.array([text]))[0].tolist() == ids
    assert asked == [["a", " bb", " ccc"], [" dddd", " eeeee"], ["eeeee", " ccc", " a"]]


def test_a_full_memory_keeps_the_units_met_again(monkeypatch):
    asked = []
    monkeypatch.setattr(units, "REMEMBERED", 8)
    memory = units.UnitMemory(lambda new: asked.extend(new) or [[len(u)] for u in new])
    for text in ("a bb", "a bb", "c d e f g h i", "a bb"):
        assert memory.encode(pa.array([text]))[0].tolist() == [len(u) for u in units.UNIT.findall(text)]
    assert asked == ["a", " bb", "c", " d", " e", " f", " g", " h", " i"]


def test_new_words_reach_the_library_many_at_a_time(monkeypatch):
    own, library, handed = definition("byte_bpe_50k.json"), Tokenizer.from_str(definition("byte_bpe_50k.json")), []

    class Counted:
        no_truncation = no_padding = staticmethod(lambda: None)
        from_str = staticmethod(lambda _: Counted())

        def encode_batch_fast(self, texts, **options):
            handed.extend(texts)
            return library.encode_batch_fast(texts, **options)

    monkeypatch.setattr("tokenizers.Tokenizer", Counted)
    text = " ".join(f"word{k}." for k in range(2000))
    ids, _ = library_tokens.LibraryEncoder(own).encode(pa.array([text]))
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(handed) < 50


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encoded_together_equal_the_library(name):
    library, encoder = Tokenizer.from_str(definition(name)), library_tokens.LibraryEncoder(definition(name))
    rng = random.Random(7)
    pieces = [*"      ab.\n\t\x0b\x1c\x85\xa0é日\u2003\u3000\u200b", "'s", "<|endoftext|>", "The", "12", "!?"]
    for _ in range(200):
        texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(5)]
        ids, offsets = encoder.encode(pa.array(texts))
        for text, a, b in zip(texts, offsets[:-1], offsets[1:], strict=True):
            assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids


def test_new_words_are_joined_though_the_tokenizer_changes_them(monkeypatch):
    own, library, calls = definition("word_bpe_49k.json"), Tokenizer.from_str(definition("word_bpe_49k.json")), []

    class Counted:
        no_truncation = no_padding = staticmethod(lambda: None)
        from_str = staticmethod(lambda _: Counted())

        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return library.encode_batch_fast(texts, **options)

    monkeypatch.setattr("tokenizers.Tokenizer", Counted)
    # Made up for the test: some words hold the control character that is put between words.
    text = "\u0301a \x01 \x01, ,\x01b <|endoftext|> " + " ".join(f"Wörd{k}.\nÄ" for k in range(2000))
    ids, _ = library_tokens.LibraryEncoder(own).encode(pa.array([text]))
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert sum(calls) < 50


def test_packing_places_every_token_once(docs, empty):
    library = Tokenizer.from_str(definition("word_bpe_49k.json"))
    rows = packing.pack_documents(docs, definition("word_bpe_49k.json"), capacity=64).collect()
    texts = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()}
    for k, ids in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:n]) for n in range(len(pieces))]
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        for r in pieces:
            raw = b"".join(i.to_bytes(4, "little") for i in ids[r.start:r.start + r.length])
            assert r.ids_crc32 == zlib.crc32(raw)
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 64 and sorted(filled) == list(range(len(filled)))
    assert packing.pack_documents(empty, definition("word_bpe_49k.json")).count() == 0


def test_patterns_use_the_whole_histogram():
    counts = {n: 1 + n * 7 % 13 for n in range(1, 65)}
    used = Counter()
    for lengths, count in packing.pack_histogram(counts, 64):
        assert sum(lengths) <= 64
        for length in lengths:
            used[length] += count
    assert used == counts


def test_token_files_round_trip(spark, docs, empty):
    library = Tokenizer.from_str(definition("byte_bpe_50k.json"))
    path = new_output_dir(spark, "test-token-files")
    token_files.write_token_files(docs, definition("byte_bpe_50k.json"), path)
    got, before = by_id(token_files.token_index(spark, path)), 0
    for row in docs.orderBy("doc_id").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [0]
        raw = b"".join(i.to_bytes(4, "little") for i in ids)
        assert tuple(got[row.doc_id]) == (row.doc_id, before, len(ids), zlib.crc32(raw))
        before += len(ids)
    segment = spark.read.parquet(f"{path}/segments").first().asDict()
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()["data"])
    text = by_id(docs)[segment["doc_ids"][1]].text
    assert token_files.read_document(segment, 1, dictionary).tolist() == [
        *library.encode(text or "", add_special_tokens=False).ids, 0]
    path = new_output_dir(spark, "test-no-token-files")
    token_files.write_token_files(empty, definition("byte_bpe_50k.json"), path)
    assert token_files.token_index(spark, path).count() == 0


def test_simhash_groups_equal_all_pairs(docs, empty):
    def plain(text):
        found = (text or "").encode().lower().split()
        shingles = [b" ".join(found[k:k + 3]) for k in range(max(1, len(found) - 2))] if found else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r.doc_id: plain(r.text) for r in docs.collect()}
    group = dict.fromkeys(prints)
    for k in sorted(prints):
        if group[k] is None:
            todo = [k]
            while todo:
                own = todo.pop()
                group[own] = k
                todo += [o for o in prints if group[o] is None and (prints[o] ^ prints[own]).bit_count() <= 2]
    got = by_id(simhash.near_duplicates(docs), "id")
    assert {k: (r.fingerprint % 2**64, r.component_id) for k, r in got.items()} == {k: (prints[k], group[k]) for k in prints}
    assert simhash.near_duplicates(empty).count() == 0


def test_near_fingerprints_are_linked_over_chains(spark):
    # Each differs from the one before in two bits, so all are one group; the last stands alone.
    prints = [(9 - k, (1 << 2 * k) - 1) for k in range(8)] + [(20, -1)]
    got = {r.id: r.component_id for r in simhash.fingerprint_groups(
        spark.createDataFrame(prints, "id long, fingerprint long")).collect()}
    assert got == {**{9 - k: 2 for k in range(8)}, 20: 20}


def test_repeated_passages_are_cut_and_the_first_stays(spark, empty):
    passage = "\n".join(words(100 + k, 8) for k in range(30))
    long = words(7, 60)
    rows = [(1, f"own one\n{passage}\nend one"), (2, f"own two\nmore\n{passage}\nend two"), (3, f"x\n{long}\ny"),
            (4, f"other\n{long}"), (5, None), (6, ""), (7, "\n\n\n"), (8, "clean text\nwithout copies")]
    docs = spark.createDataFrame([(k, t, "kept") for k, t in rows], "doc_id long, text string, id string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert {k: got[k] for k in (1, 3, 5, 6, 7, 8)} == {k: t for k, t in rows if k not in (2, 4)}
    assert got[4] == "other" and got[2].startswith("own two") and got[2].endswith("end two")
    assert len(got[2]) < 0.5 * len(rows[1][1])
    assert line_dedup.remove_repeated_passages(docs).columns == docs.columns
    assert line_dedup.remove_repeated_passages(empty).count() == 0


def test_a_passage_of_two_lines_is_cut_whatever_surrounds_it(spark):
    passage = f"{words(1, 30)}\n{words(2, 30)}"
    rows = [(k, f"before {k}\n{passage}\nafter {k}") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert got == {0: rows[0][1], **{k: f"before {k}\nafter {k}" for k in range(1, 40)}}


def test_texts_under_one_id_are_deduplicated_apart(spark):
    copied, alone = (f"{words(k, 30)}\n{words(k + 1, 30)}" for k in (1, 3))
    rows = [(1, copied), (2, copied), (2, alone), (2, alone), (None, copied)]
    got = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [rows[0], (2, ""), *rows[2:]]))


def test_every_repeated_passage_of_fifty_words_is_cut(spark):
    rng = random.Random(11)
    pool = ["\n".join(words(1000 + 50 * p + k, rng.randrange(3, 40)) for k in range(rng.randrange(1, 12))) for p in range(30)]
    rows = [(d, "\n".join(part for k in range(4) for part in (words(90_000 + 10 * d + k, 5), rng.choice(pool)))) for d in range(80)]
    got = {r.doc_id: r.text.split("\n") for r in line_dedup.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    seen_lines = {line for own in got.values() for line in own}
    assert seen_lines == {line for _, text in rows for line in text.split("\n")}  # nothing is lost altogether
    first = {}
    for d, text in rows:
        for passage in pool:
            if passage in text and len(passage.split()) >= 50 and first.setdefault(passage, d) != d:
                assert not set(passage.split("\n")) & set(got[d]), d


def test_a_passage_of_short_lines_is_cut_whatever_surrounds_it(spark):
    # 6 lines of 9 words, 3 of 20 with a blank one between, and a long line followed by a short one.
    passages = ["\n".join(words(200 + k, 9) for k in range(6)),
                f"{words(300, 20)}\n\n{words(301, 20)}\n{words(302, 20)}", f"{words(400, 60)}\n{words(401, 4)}"]
    rows = [(k, f"before {k}\nand {k}\n{passages[k % 3]}\nafter {k}\nend {k}") for k in range(60)]
    # One line over and over: the first five stay, as only what follows them is a second passage.
    rows.append((60, "\n".join([words(500, 10)] * 14)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert {k: got[k] for k in range(60)} == {
        k: rows[k][1] if k < 3 else f"before {k}\nand {k}\nafter {k}\nend {k}" for k in range(60)}
    assert got[60].count(words(500, 10)) >= 5


def test_personal_data_plain_and_disguised():
    # All addresses and numbers are made up.
    plain = "mail a.b@mail.example.com, call +1 (017) 555-7713 from 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111"
    kinds = [(s.kind, plain[s.start:s.end]) for s in personal_data.plain_spans(plain)]
    assert kinds == [("email", "a.b@mail.example.com"), ("phone", "+1 (017) 555-7713"), ("ip", "10.0.0.255"),
                     ("card", "4111 1111 1111 1111")]
    for text, kind, found in (
            ("write to jane.roe (at) mail [dot] example [dot] com now", "email", "jane.roe (at) mail [dot] example [dot] com"),
            ("jane at example dot org", "email", "jane at example dot org"),
            ("call plus four nine one seven two five five five zero one two three ok", "phone",
             "plus four nine one seven two five five five zero one two three"),
            ("ask jane at example.com now", "email", "jane at example.com"),
            ("see j.roe at example.com", "email", "j.roe at example.com"),
            ("ask jane at example [dot] com now", "email", "jane at example [dot] com"),
            ("ask jane at mail dot nl now", "email", "jane at mail dot nl"),
            ("call +1 202 fıve FIVE five 0199 ok", "phone", "+1 202 fıve FIVE five 0199"),
            ("bob＠exаmple.com", "email", "bob＠exаmple.com"), ("from １０.0.0.7.", "ip", "１０.0.0.7")):
        assert (kind, found) in [(s.kind, text[s.start:s.end]) for s in personal_data.disguised_spans(text)], text
    for text in ("look at the dot on a map", "look at the dot in it", "more at www.example.com",
                 "the code is available at github.com today", "look at README.md for details", "one two three four five", "un deux trois", ""):
        assert personal_data.disguised_spans(text) == []


def test_long_white_space_takes_linear_time():
    for text in ("а" + " " * 200_000, "five" + " " * 200_000 + "x", "a dot" + " " * 200_000, "x" + " " * 200_000 + "[" + " " * 200_000):
        assert personal_data.disguised_spans(text) == []


def test_near_duplicates_with_repeated_and_null_ids(spark):
    long = words(50, 60)
    rows = [(1, long), (1, long), (1, words(51, 60)), (2, long), (None, long), (None, "alone")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame(
        [rows[0], rows[2], rows[4], rows[5]], "doc_id long, text string").collect()))


def test_every_text_that_needs_rewriting_is_looked_at():
    # All addresses and numbers are made up.
    texts = ["+1 202 555 zero one nine nine.", "+1 202 five five five 0199", "mail jane at example.com", "jane at mail dot nl",
             "jane at example [dot] com", "write jane\u00a0at\u2003example.com", "ten dot one dot 0.7"]
    parts = ["at", "dot", "(at)", "[ punkt ]", "{", "}", "five", "SIX", "fünf", "eıns", "plus", "+1 202 555", "0199", "jane",
             "example", "com", ".", "-", " ", " ", " ", "\u00a0", "\x1c", "\x0b", "\x85", "\u3000", "\n"]
    rng = random.Random(4)
    texts += ["".join(rng.choices(parts, k=9)) for _ in range(20_000)]
    texts += [f"a{chr(k)}b" for k in range(0x20000) if not 0xD800 <= k < 0xE000]
    signs = pc.match_substring_regex(pa.array(texts), personal_data.SIGNS).to_pylist()
    assert [t for t, sign in zip(texts, signs, strict=True) if not sign and personal_data.REWRITE.search(t)] == []
    found = personal_data.find_in_column(pa.array(texts[:6]))
    assert [[s.kind for s in spans] for _, spans in found] == [["phone"]] * 2 + [["email"]] * 4


def test_personal_data_of_a_table(spark, docs, empty):
    got = by_id(personal_data.personal_data(docs), "id")
    assert len(got) == docs.count() and all(r.spans == "" for r in got.values())
    text = "to x@y.example.com!"  # made up
    masked = spark.createDataFrame([(text,), (None,), ("",)], "text string").select(personal_data.redact(spark, "text"))
    assert [r[0] for r in masked.collect()] == ["to <EMAIL>!", None, ""]
    assert personal_data.personal_data(empty).count() == 0


def test_language_model_scores(docs, empty):
    pieces = lattice_lm.read_pieces(tokenizer_file("byte_bpe_50k.tiktoken"))
    used = F.col("doc_id") % 3 != 0
    got = by_id(lattice_lm.score_texts(docs, used, pieces), "id")
    token = lambda text: [*(text or "").encode().lower().split(), b""]
    texts = {r.doc_id: token(r.text) for r in docs.collect()}
    counts = Counter(w for k, t in texts.items() if k % 3 for w in t)
    total = sum(counts.values())
    for k, t in texts.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(t), sum(w in counts for w in t), total)
        assert got[k].base_score == pytest.approx(base) and -math.inf < got[k].score < 0
    assert lattice_lm.score_texts(empty, used, pieces).count() == 0


def test_word_probabilities_of_all_classes_add_up_to_one(spark):
    # Every word is seen, and each one-word text has a word and an end, which is about as likely in both classes.
    seen = [(k, f"{'red' if k % 3 else 'rot'} {'house' if k % 2 else 'haus'} tree", "a" if k % 3 else "b") for k in range(300)]
    single = [(1000 + k, w, "a") for k, w in enumerate(["red", "rot", "house", "haus", "tree", ""])]
    docs = spark.createDataFrame(seen + single, "doc_id long, text string, kind string")
    pieces = lattice_lm.read_pieces(tokenizer_file("byte_bpe_50k.tiktoken"))
    got = by_id(lattice_lm.score_texts(docs, F.col("doc_id") < 1000, pieces, group=F.col("kind")), "id")
    end = 10 ** got[1005].score
    assert sum(10 ** got[k].score for k in range(1000, 1005)) / end + end == pytest.approx(1, abs=0.01)


def test_lattice_sums_over_all_segmentations():
    import numpy as np

    pieces = [b" ", b"a", b"b", b"ab", b" a", b"ba"]
    scores = np.log([0.1, 0.2, 0.3, 0.15, 0.25, 0.05, 0.4])
    value = dict(zip(pieces, np.exp(scores), strict=False))

    def total(text):
        return 1 if not text else sum(value[p] * total(text[len(p):]) for p in pieces if text.startswith(p))

    words_ = [b"a", b"ab", b"abab", b"bbaab"]
    got, uses = lattice_lm.Lattice.of(pieces).sums(np.array(words_, object), scores, count=True)
    assert np.exp(got) == pytest.approx([0.4 * total(b" " + w) for w in words_])
    assert sum(n * len(p) for n, p in zip(uses, pieces, strict=False)) == pytest.approx(sum(len(w) + 1 for w in words_))


def test_quality_learns_to_tell_held_out_texts(spark, docs, empty):
    # Good texts are plain words, bad ones the same words with symbols.
    rows = [(k, words(k, 60) if k % 2 else words(k, 60).replace(" ", "$$$ "), k % 2) for k in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    texts = labelled.drop("quality")
    model = quality.train(texts, labelled.drop("text").filter("doc_id < 150"))
    score = quality.quality_score(spark, model, "text").alias("score")
    right = [(r.score > 0.5) == (r.doc_id % 2 == 1) for r in texts.filter("doc_id >= 150").select("doc_id", score).collect()]
    assert sum(right) >= 0.95 * len(right)
    assert all(0 <= r.score <= 1 for r in docs.select(score).collect())
    assert empty.select(score).count() == 0
    assert quality.train(empty, labelled.drop("text")).temperature == 1


def test_pipeline_keeps_columns_and_survives_an_empty_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), small_dir).columns == docs.columns, name
    packed = corpus_pipeline.run(spark, small_dir)
    assert 0 < packed.select("doc_id").distinct().count() <= docs.count()


def test_pooling_lays_out_the_vectors_of_few_words_at_a_time():
    text = pa.array([" ".join(f"w{k % 700}" for k in range(3000))] * 100 + [" ".join(["long"] * 200_000)])
    vectors = np.ones((quality.CORES + quality.MARKS, quality.DIMENSIONS), np.float32)
    tracemalloc.start()
    try:
        features = quality.pooled(text, vectors)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.allclose(features[:, :quality.DIMENSIONS], 1)
    assert peak < 48 << 20
