"""Reports on app reviews: ratings by release, and words that unhappy reviewers use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.text import clean_text, trim_space
from quarry.plans.reviews import FILLER
from quarry.sources.tables import read_table


def release_ratings(reviews: DataFrame) -> DataFrame:
    """Per app release its number of reviews and ratings, next to those of the release before it.

    Releases are ordered number by number.  Only the few releases are ordered,
    not the reviews.  Reviews without a proper release count under a dash.
    """
    text = trim_space(F.col("appVersion"))
    numbers = F.transform(F.split(text, r"\."), lambda n: F.regexp_replace(n, "^0+(?=[0-9])", ""))
    release = F.when(text.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\z"), F.array_join(numbers, ".")).otherwise(FILLER)
    replied = F.coalesce(trim_space(F.col("replyContent")), F.lit("")) != ""
    totals = reviews.distinct().groupBy(release.alias("release")).agg(
        F.count("*").alias("reviews"), F.avg("score").alias("mean_score"),
        F.avg(F.coalesce(F.col("score") == 1, F.lit(False)).cast("int")).alias("one_star_share"),
        F.avg(replied.cast("int")).alias("reply_share"))
    # A longer number is a greater one, however many digits it has.
    place = F.transform(F.split("release", r"\."), lambda n: F.struct(F.length(n), n))
    before = Window.partitionBy(F.col("release") == FILLER).orderBy(place)
    return totals.select("*", F.lag("release").over(before).alias("previous_release"),
                         (F.col("mean_score") - F.lag("mean_score").over(before)).alias("score_change"))


def complaint_terms(reviews: DataFrame, low: int = 2) -> DataFrame:
    """Per word the unhappy and other reviews that contain it, and how much more usual it is in unhappy ones."""
    words = F.array_distinct(F.transform(
        F.regexp_extract_all(clean_text(F.col("content")), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1)), F.lower))
    rated = reviews.distinct().select(words.alias("terms"), (F.col("score") <= low).alias("unhappy"))
    counts = [F.count_if("unhappy").alias("unhappy_reviews"), F.count_if(~F.col("unhappy")).alias("other_reviews")]
    terms = rated.select("unhappy", F.explode("terms").alias("term")).groupBy("term").agg(*counts)
    everyone = rated.agg(F.struct(*counts)).scalar()
    shares = [F.col(side) / F.nullif(everyone[side], F.lit(0)) for side in ("unhappy_reviews", "other_reviews")]
    return terms.withColumn("lift", shares[0] / F.nullif(shares[1], F.lit(0.0)))


def run_reviews_release_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return release_ratings(read_table(spark, folder, "app_reviews"))


def run_reviews_complaint_terms(spark: SparkSession, folder: str) -> DataFrame:
    return complaint_terms(read_table(spark, folder, "app_reviews"))
