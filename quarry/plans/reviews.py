"""App-store review cleaning and the document-collection queries over it.

``clean_reviews`` is one narrow plan (no shuffle until the final sort):
clean ``content``, parse the review time under several formats, then turn
every cell that is NULL, empty or white space into ``-``.  The ordering by
review time is a range-partitioned sort, so it scales with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_timestamp
from quarry.functions.text import UNICODE_SPACE, clean_text
from quarry.operators.relational import numbered_top_k
from quarry.session import new_output_dir
from quarry.sources.files import csv_write, input_status, next_version_path, read_documents, replace_documents
from quarry.sources.tables import read_table

# Formats accepted for the review time, tried in order.
REVIEW_TIME_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "dd/MM/yyyy HH:mm"]
FILLER = "-"
REVIEW_SCHEMA = ("reviewId STRING, userName STRING, content STRING, score INT, thumbsUpCount BIGINT, "
                 "reviewCreatedVersion STRING, at STRING, replyContent STRING, repliedAt STRING, appVersion STRING")


def fill_blank(col: Column, token: str = FILLER) -> Column:
    """NULL, empty and white-space-only text becomes ``token``."""
    text = col.cast("string")
    blank = text.isNull() | text.rlike(f"(?U)^[{UNICODE_SPACE}]*$")
    return F.when(blank, F.lit(token)).otherwise(text)


def clean_reviews_unsorted(reviews: DataFrame, time_col: str = "at") -> DataFrame:
    """Cleaned records without the final ordering (row-local, for streaming batches)."""
    cols = []
    for field in reviews.schema.fields:
        c = F.col(field.name)
        if field.name == "content":
            c = clean_text(c)
        cols.append(fill_blank(c).alias(field.name))
    at_ts = parse_timestamp(F.col(time_col), REVIEW_TIME_FORMATS) if time_col in reviews.columns \
        else F.lit(None).cast("timestamp")
    return reviews.select(*cols, at_ts.alias("at_ts"))


def clean_reviews(reviews: DataFrame, time_col: str = "at") -> DataFrame:
    """Clean content, parse the time, fill blanks; ordered by time with failures last.

    Rows with equal times (all unparseable ones among them) may come in any
    order, so a hash of the row is a secondary sort key: range partitioning
    then splits a large group of equal times over several tasks.
    """
    cleaned = clean_reviews_unsorted(reviews, time_col)
    spread = F.xxhash64(*[F.col(c) for c in cleaned.columns])
    return cleaned.orderBy(F.col("at_ts").asc_nulls_last(), spread)


def _likes() -> Column:
    return F.col("thumbsUpCount").try_cast("bigint")


def most_liked_reviews(cleaned: DataFrame, k: int = 5) -> DataFrame:
    top = numbered_top_k(cleaned.select("reviewId", "content", _likes().alias("likes")),
                         [F.col("likes").desc_nulls_last(), F.col("reviewId").asc()], k)
    return top.select("rank", "reviewId", "content", "likes")


def short_reviews(cleaned: DataFrame, n: int = 5) -> DataFrame:
    return cleaned.where(F.length("content") < n).select("reviewId", "content")


def mean_likes_by_time(cleaned: DataFrame, grain: str = "raw") -> DataFrame:
    if grain == "raw":
        period = F.col("at")
    elif grain == "day":
        period = F.date_format(F.to_date("at_ts"), "yyyy-MM-dd")
    else:
        raise ValueError(f"unknown grain: {grain}")
    return (cleaned.groupBy(period.alias("period"))
            .agg(F.avg(_likes()).alias("mean_likes"), F.count(F.lit(1)).alias("records")))


def input_ready(df: DataFrame) -> bool:
    """True when the arrived input holds at least one data row (reads one row at most)."""
    return not df.isEmpty()


def ingest_reviews(spark: SparkSession, reviews: DataFrame, root: str) -> DataFrame:
    """Clean an arrived review file and make the result the document collection.

    Skips the run when the input has no rows.  Otherwise writes the cleaned file
    sorted by review time (CSV, under ``root/cleaned``) and a new version of the
    collection (JSON Lines, under ``root/collection``) from the same cleaned
    rows, and returns the collection's newest version.  Running twice on one
    file yields the same collection content.
    """
    schema = clean_reviews_unsorted(reviews).schema
    if not input_ready(reviews):
        return spark.createDataFrame([], schema)
    cleaned = clean_reviews(reviews)
    csv_write(cleaned, next_version_path(spark, f"{root}/cleaned"))
    replace_documents(cleaned, f"{root}/collection")
    return read_documents(spark, f"{root}/collection", schema).orderBy(F.col("at_ts").asc_nulls_last())


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return clean_reviews(read_table(spark, folder, "app_reviews"))


def run_clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return _cleaned(spark, folder)


def run_most_liked_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return most_liked_reviews(clean_reviews_unsorted(read_table(spark, folder, "app_reviews")))


def run_short_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return short_reviews(clean_reviews_unsorted(read_table(spark, folder, "app_reviews")))


def run_mean_likes_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return mean_likes_by_time(clean_reviews_unsorted(read_table(spark, folder, "app_reviews")))


def run_reviews_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the review file; a missing or empty one gives an empty collection."""
    if input_status(spark, f"{folder.rstrip('/')}/app_reviews.parquet", "parquet") != "ready":
        return clean_reviews_unsorted(spark.createDataFrame([], REVIEW_SCHEMA))
    return ingest_reviews(spark, read_table(spark, folder, "app_reviews"), new_output_dir(spark, "reviews"))
