"""Ratings by release and complaint words over reviews made up for the test."""

from __future__ import annotations

from quarry.plans import review_reports


def reviews(spark, rows):
    return spark.createDataFrame(rows, "reviewId string, appVersion string, score int, replyContent string, content string")


def test_releases_are_ordered_by_number(spark):
    found = {r.release: tuple(r)[1:] for r in review_reports.release_ratings(reviews(spark, [
        ("a", "7.10.0", 1, "  ", "x"), ("a", "7.10.0", 1, "  ", "x"), ("a", "7.10.0", 5, "hi", "x"), ("b", " 07.9.01\n", 5, None, "x"),
        ("c", None, 2, "", "x"), ("c", "7.9", 2, "", "x"), ("d", "7.9.1.2", 2, "", "x"), ("e", "10.0.00", 3, "", "x")])).collect()}
    assert found == {"7.9.1": (1, 5.0, 0.0, 0.0, None, None), "7.10.0": (2, 3.0, .5, .5, "7.9.1", -2.0),
                     "10.0.0": (1, 3.0, 0.0, 0.0, "7.10.0", 0.0), "-": (3, 2.0, 0.0, 0.0, None, None)}


def test_complaint_words_count_once_a_review(spark):
    found = {tuple(r) for r in review_reports.complaint_terms(reviews(spark, [
        ("a", "", 1, "", "Crash crash! Не работает"), ("b", "", 2, "", "slow"), ("c", "", 5, "", "crash-free 100"), ("d", "", 4, "", None),
        ("e", "", 3, "", "slow"), ("e", "", 3, "", "slow"), ("f", "", 5, "", "!")])).collect()}
    assert found == {("crash", 1, 1, 2.0), ("не", 1, 0, None), ("работает", 1, 0, None), ("slow", 1, 1, 2.0), ("free", 0, 1, 0.0),
                     ("100", 0, 1, 0.0)}
