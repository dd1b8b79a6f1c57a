"""Streams against batch results, across a stop and a restart from the checkpoint."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.plans import flights
from quarry.plans.reviews import clean_reviews
from quarry.session import new_output_dir
from quarry.sources.tables import read_table
from quarry.streaming.flights import start_feed_stream
from quarry.streaming.reviews import cleaned_collection, start_arrival_stream


def land_by_day(feed, landing, days):
    for day in days:
        (feed.where(F.to_date("change_ts") == F.lit(day)).coalesce(1)
         .write.parquet(f"{landing}/day={day.isoformat()}"))


def test_feed_stream_equals_one_batch_run(spark, small_dir):
    feed = read_table(spark, small_dir, "flight_feed")
    days = [r.d for r in feed.select(F.to_date("change_ts").alias("d")).distinct().orderBy("d").collect()]
    root = new_output_dir(spark, "test-feed-stream")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    wh = flights.FlightWarehouse(spark, f"{root}/warehouse")
    half = len(days) // 2
    land_by_day(feed, landing, days[:half])
    start_feed_stream(spark, f"{landing}/*", feed.schema, checkpoint, wh, files_per_batch=16).awaitTermination()
    land_by_day(feed, landing, days[half:])
    start_feed_stream(spark, f"{landing}/*", feed.schema, checkpoint, wh, files_per_batch=16).awaitTermination()

    batch = flights.FlightWarehouse(spark, new_output_dir(spark, "test-feed-batch"))
    batch.run(feed)
    assert wh.fact_view().exceptAll(batch.fact_view()).count() == 0
    assert batch.fact_view().exceptAll(wh.fact_view()).count() == 0
    log = wh.log()
    assert log.count() == log.select("batch_date", "procedure_name").distinct().count()


def test_review_stream_restart(spark, small_dir):
    reviews = read_table(spark, small_dir, "app_reviews")
    root = new_output_dir(spark, "test-review-stream")
    landing, checkpoint, sink = f"{root}/landing", f"{root}/checkpoint", f"{root}/sink"
    part = F.pmod(F.xxhash64(*reviews.columns), F.lit(3))
    for i in range(3):
        if i == 2:
            start_arrival_stream(spark, f"{landing}/*", reviews.schema, checkpoint, sink).awaitTermination()
        reviews.where(part == i).coalesce(1).write.parquet(f"{landing}/p={i}")
    start_arrival_stream(spark, f"{landing}/*", reviews.schema, checkpoint, sink).awaitTermination()
    got, want = cleaned_collection(spark, sink), clean_reviews(reviews)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
