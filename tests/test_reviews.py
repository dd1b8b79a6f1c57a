"""Review cleaning against Python's own regular expressions, and the ingest guard."""

from __future__ import annotations

import re

from quarry.functions.text import clean_text
from quarry.plans import reviews
from quarry.session import new_output_dir
from quarry.sources.tables import read_table

KEEP = re.compile(r'[^a-zA-Z0-9а-яА-ЯёЁ\s.,!?:;\-"\'()]')


def python_clean(text):
    if text is None:
        return None
    return re.sub(r"\s+", " ", KEEP.sub("", text)).strip()


def test_clean_text_matches_python(spark, small_dir):
    df = read_table(spark, small_dir, "app_reviews").select("content")
    got = [r.c for r in df.select(clean_text(df["content"]).alias("c")).collect()]
    want = [python_clean(r.content) for r in df.collect()]
    assert got == want


def test_clean_text_edge_cases(spark):
    # Made-up review texts for the test.
    texts = ["😀😀", "two words", "NA", "  ", None, "Привет, мир!", "café ok", "a b\u001fc"]
    df = spark.createDataFrame([(t,) for t in texts], "content string")
    got = [r.c for r in df.select(clean_text(df["content"]).alias("c")).collect()]
    assert got == [python_clean(t) for t in texts]


def test_blank_cells_become_dash_and_order(spark):
    # Made-up review rows for the test.
    rows = [("r1", "u", "😀", 5, None, "1", "2024-01-02 10:00:00", None, None, None),
            ("r2", "u", "NA", 4, 3, " ", "03/01/2024 09:30", "", None, None),
            ("r3", "u", "good", 3, 0, "1", "garbage", None, None, None),
            ("r4", "u", "fine", 3, 0, "1", "2023-12-31T23:59:59", None, None, None)]
    schema = ("reviewId string, userName string, content string, score int, thumbsUpCount bigint, "
              "reviewCreatedVersion string, at string, replyContent string, repliedAt string, appVersion string")
    out = reviews.clean_reviews(spark.createDataFrame(rows, schema)).collect()
    assert [r.reviewId for r in out] == ["r4", "r1", "r2", "r3"]
    by_id = {r.reviewId: r for r in out}
    assert by_id["r1"].content == "-" and by_id["r1"].thumbsUpCount == "-"
    assert by_id["r2"].content == "NA" and by_id["r2"].reviewCreatedVersion == "-"
    assert by_id["r2"].replyContent == "-" and by_id["r2"].thumbsUpCount == "3"
    assert by_id["r3"].at_ts is None


def test_ingest_skips_empty_input_and_replaces_collection(spark, small_dir):
    reviews_df = read_table(spark, small_dir, "app_reviews")
    out = new_output_dir(spark, "test-ingest")
    empty = reviews.ingest_reviews(spark, reviews_df.limit(0), out)
    assert empty.count() == 0
    first = reviews.ingest_reviews(spark, reviews_df, out)
    first_rows = first.collect()
    again = reviews.ingest_reviews(spark, reviews_df, out)
    assert len(first_rows) == reviews_df.count()
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, first_rows), key=repr)
    half = reviews.ingest_reviews(spark, reviews_df.limit(10), out)
    assert half.count() == 10


def test_most_liked_and_short(spark, small_dir):
    raw = read_table(spark, small_dir, "app_reviews")
    cleaned = reviews.clean_reviews_unsorted(raw)
    rows = cleaned.collect()
    likes = sorted(((int(r.thumbsUpCount) if r.thumbsUpCount != "-" else None, r.reviewId) for r in rows),
                   key=lambda t: (t[0] is None, -(t[0] or 0), t[1]))[:5]
    got = [(r.likes, r.reviewId) for r in reviews.most_liked_reviews(cleaned).orderBy("rank").collect()]
    assert got == likes
    short = sorted(r.reviewId for r in rows if len(r.content) < 5)
    assert sorted(r.reviewId for r in reviews.short_reviews(cleaned).collect()) == short


def test_mean_likes_by_time_raw_and_day(spark, small_dir):
    cleaned = reviews.clean_reviews_unsorted(read_table(spark, small_dir, "app_reviews"))
    rows = cleaned.collect()
    for grain in ("raw", "day"):
        groups = {}
        for r in rows:
            key = r.at if grain == "raw" else (r.at_ts.date().isoformat() if r.at_ts else None)
            groups.setdefault(key, []).append(None if r.thumbsUpCount == "-" else int(r.thumbsUpCount))
        want = {k: (sum(v for v in vs if v is not None) / len([v for v in vs if v is not None])
                    if any(v is not None for v in vs) else None, len(vs)) for k, vs in groups.items()}
        got = {r.period: (r.mean_likes, r.records) for r in reviews.mean_likes_by_time(cleaned, grain).collect()}
        assert got.keys() == want.keys()
        for k in want:
            assert got[k][1] == want[k][1]
            assert (got[k][0] is None and want[k][0] is None) or abs(got[k][0] - want[k][0]) < 1e-9
