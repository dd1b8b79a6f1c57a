"""The flight change feed consumed as a file stream.

Feed files landing in a folder are read as a stream; every micro-batch is
handed to ``FlightWarehouse.run``, which stages the changes it has not consumed
yet, loads the star schema and writes the audit log last.  The stream's
checkpoint records which files were consumed; a micro-batch replayed after a
failure finds its changes consumed or finishes them, so nothing is lost or
repeated, and files may hold lower change ids than those before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarry.plans.flights import FlightWarehouse


def start_feed_stream(spark: SparkSession, landing_dir: str, schema: StructType, checkpoint_dir: str,
                      warehouse: FlightWarehouse, files_per_batch: int = 1) -> StreamingQuery:
    """Load each micro-batch of landed feed files into ``warehouse``; drains and stops."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))

    def load(batch: DataFrame, batch_id: int) -> None:
        warehouse.run(batch)

    return (stream.writeStream.foreachBatch(load)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())
