"""Review files processed as they land, and collections reloaded on publication.

``start_arrival_stream`` reads a landing folder as a file stream and cleans
every micro-batch (the cleaning is row-local, so batch-wise cleaning equals
cleaning everything at once).  Each batch is written to its own
``batch_id=N`` folder with overwrite: after a restart Spark replays an
uncommitted batch with the same files and the same id, so a replay replaces
its output instead of adding to it.  The checkpoint records which files were
consumed, so each file is processed once across restarts.

``start_publication_stream`` watches a folder of published cleaned datasets;
every micro-batch makes all that has landed of the newest publication the
collection's next version, so one that lands in parts ends up whole (older
versions stay; readers take the newest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarry.plans.reviews import clean_reviews_unsorted
from quarry.sources.files import replace_documents


def start_arrival_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                         checkpoint_dir: str, sink_dir: str, fmt: str = "parquet",
                         files_per_batch: int = 1) -> StreamingQuery:
    """Clean review files as they land; drains what is there (``availableNow``) and stops."""
    reader = spark.readStream.schema(schema).format(fmt).option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        reader = reader.option("header", "true").option("multiLine", "true").option("escape", '"')
    stream = reader.load(landing_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        clean_reviews_unsorted(batch).write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")

    return (stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def cleaned_collection(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Everything the arrival stream has written, ordered by review time."""
    return (spark.read.parquet(sink_dir).drop("batch_id")
            .orderBy(F.col("at_ts").asc_nulls_last()))


def start_publication_stream(spark: SparkSession, publications_dir: str, schema: StructType,
                             checkpoint_dir: str, collection_dir: str) -> StreamingQuery:
    """Replace the collection with the newest publication whenever files of one land.

    Publications are Parquet files carrying a ``publication`` column whose order
    is the publishing order.
    """
    stream = spark.readStream.schema(schema).parquet(publications_dir)

    def replace(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        landed = spark.read.schema(schema).parquet(publications_dir)
        newest = landed.agg(F.max("publication")).first()[0]
        replace_documents(landed.where(F.col("publication") == newest).drop("publication"), collection_dir)

    return (stream.writeStream.foreachBatch(replace)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())
