"""Flight change feed to a star schema: staging, dimensions, fact, audit log.

The feed is a change table.  A run consumes every change not consumed before,
split into daily batches by the UTC date of ``change_ts``:

* raw to staging: each batch's INSERT changes (update inserts included) are
  staged; one audit row per batch records the staged count.
* staging to analytics: passenger, pilot and airport dimensions gain their
  unseen natural keys (attributes of the key's earliest row), the fact gets
  one row per staged row with resolved surrogate keys, and an audit row per
  batch records the fact count.

All batches of a run are processed set-based in one plan.  That equals
processing them one by one: dimensions are insert-only and a key's first
batch and row are found with a partially aggregated ``min_by``.  Changes,
staged rows, fact and log are partitioned by ``run_id``, and each step writes
its log rows last.  A change counts as consumed, and a run's staged rows as
loaded, once the log says so.  A run that stops midway is therefore finished by
the next one, which replaces the same partitions and repeats nothing, whatever
has arrived since and in whatever order.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.dates import utc_time
from quarry.operators.warehouse import ADMIN_ROLE, assign_keys, insert_if_absent, rows_for_role, state_as_of
from quarry.session import new_output_dir, run_concurrently
from quarry.sources.tables import read_table, table_version

RAW_COLUMNS = ["row_index", "passenger_id", "first_name", "last_name", "gender", "age", "nationality",
               "airport_name", "airport_country_code", "country_name", "airport_continent", "continents",
               "departure_date", "arrival_airport", "pilot_name", "flight_status", "ticket_type",
               "passenger_status"]
LOG_SCHEMA = ("batch_date DATE, procedure_name STRING, table_name STRING, rows_inserted BIGINT, "
              "rows_updated BIGINT, last_change_id BIGINT, log_timestamp TIMESTAMP")
STAGE_STEP = ("raw_to_staging", "STG_FLIGHTS")
ANALYTICS_STEP = ("staging_to_analytics", "FACT_FLIGHTS")
DEFAULT_AS_OF = dt.datetime(2024, 2, 15)


def distinct_changes(feed: DataFrame) -> DataFrame:
    """One row per change_id (a change delivered twice counts once)."""
    return feed.dropDuplicates(["change_id"])


@dataclass
class FlightWarehouse:
    """Folders of one warehouse: staging, staged archive, dimensions, fact, log."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: StructType | str | None = None) -> DataFrame | None:
        try:
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            return reader.parquet(self.path(name))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def log(self) -> DataFrame:
        """One row per batch and step; a batch whose changes came in several runs counts them all."""
        log = self._read("etl_log")
        if log is None:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return log.groupBy("batch_date", "procedure_name", "table_name").agg(
            F.sum("rows_inserted").alias("rows_inserted"), F.sum("rows_updated").alias("rows_updated"),
            F.max("last_change_id").alias("last_change_id"), F.max("log_timestamp").alias("log_timestamp"))

    def table(self, name: str) -> DataFrame | None:
        return self._read(name)

    def _write_partitions(self, df: DataFrame, name: str, by: list[str]) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*by).parquet(self.path(name)))

    def _append_log(self, rows: DataFrame) -> None:
        self._write_partitions(rows.coalesce(1), "etl_log", ["run_id", "procedure_name"])

    def offset(self) -> int:
        """Highest change_id consumed by a completed staging step (-1 before the first run)."""
        value = self.runs().agg(F.max("last_change_id")).first()[0]
        return -1 if value is None else int(value)

    def runs(self, step: tuple[str, str] = STAGE_STEP) -> DataFrame:
        """Log rows of a step, with their run."""
        log = self._read("etl_log")
        if log is None:
            log = self.spark.createDataFrame([], f"{LOG_SCHEMA}, run_id BIGINT")
        return log.where(F.col("procedure_name") == step[0])

    # Step 1 ---------------------------------------------------------------
    def raw_to_staging(self, feed: DataFrame, now: dt.datetime | None = None) -> None:
        done = self.runs().select("run_id").distinct()
        run_id = int(done.agg(F.coalesce(F.max("run_id") + 1, F.lit(0))).first()[0])
        consumed = self.table("changes")
        if consumed is not None:
            known = consumed.join(done, "run_id", "left_semi").select("change_id")
            feed = feed.join(known, "change_id", "left_anti")
        pending = (distinct_changes(feed).withColumn("batch_date", F.to_date("change_ts"))
                   .withColumn("run_id", F.lit(run_id).cast("bigint")))
        # The run's changes are deduplicated once and written; the staged rows
        # and the audit rows are then cheap reads of that table.
        self._write_partitions(pending, "changes", ["run_id"])
        changes = self.table("changes").where(F.col("run_id") == run_id)
        staged = changes.where(F.col("change_action") == "INSERT").select(
            "change_id", "change_ts", *RAW_COLUMNS, "batch_date", "run_id")
        self._write_partitions(staged, "staged_archive", ["run_id"])
        stamp = F.lit(now).cast("timestamp") if now else F.current_timestamp()
        log = (changes.groupBy("batch_date")
               .agg(F.count_if(F.col("change_action") == "INSERT").alias("rows_inserted"),
                    F.max("change_id").alias("last_change_id"))
               .select("batch_date", F.lit(STAGE_STEP[0]).alias("procedure_name"),
                       F.lit(STAGE_STEP[1]).alias("table_name"), "rows_inserted",
                       F.lit(None).cast("bigint").alias("rows_updated"), "last_change_id",
                       stamp.alias("log_timestamp"), F.lit(run_id).cast("bigint").alias("run_id")))
        self._append_log(log)

    # Step 2 ---------------------------------------------------------------
    def staging_to_analytics(self, now: dt.datetime | None = None) -> None:
        """Load the staged rows of every run that has no log row of this step yet."""
        work = self.runs().join(self.runs(ANALYTICS_STEP).select("run_id").distinct(), "run_id", "left_anti")
        archive = self.table("staged_archive")
        if archive is None or work.isEmpty():
            return
        staged = archive.join(work.select("run_id").distinct(), "run_id", "left_semi")
        order = [F.col("batch_date"), F.col("change_id")]

        passengers = staged.where(F.col("passenger_id").isNotNull()).select(
            "passenger_id", "first_name", "last_name", "gender", F.col("age").cast("int").alias("age"),
            "nationality", "batch_date", "change_id")
        pilots = staged.where(F.col("pilot_name").isNotNull()).select("pilot_name", "batch_date", "change_id")

        departures = staged.where(F.col("airport_name").isNotNull()).select(
            "airport_name", F.col("airport_country_code").alias("airport_code"), "country_name",
            F.col("continents").alias("continent"), "batch_date", F.lit(0).alias("stub"), "change_id")
        stubs = staged.where(F.col("arrival_airport").isNotNull()).select(
            F.col("arrival_airport").alias("airport_name"), F.lit(None).cast("string").alias("airport_code"),
            F.lit(None).cast("string").alias("country_name"), F.lit(None).cast("string").alias("continent"),
            "batch_date", F.lit(1).alias("stub"), "change_id")
        # The three dimensions are independent, so their updates run as concurrent jobs.
        run_concurrently({
            "passengers": lambda: self._add_members(
                "dim_passenger", "passenger_key", passengers, ["passenger_id"], order,
                ["passenger_id", "first_name", "last_name", "gender", "age", "nationality"]),
            "pilots": lambda: self._add_members("dim_pilot", "pilot_key", pilots, ["pilot_name"], order,
                                                ["pilot_name"]),
            "airports": lambda: self._add_members(
                "dim_airport", "airport_key", departures.unionByName(stubs), ["airport_name"],
                [F.col("batch_date"), F.col("stub"), F.col("change_id")],
                ["airport_name", "airport_code", "country_name", "continent"]),
        })

        self._write_partitions(self.resolve_fact(staged), "fact_flights", ["run_id"])
        stamp = F.lit(now).cast("timestamp") if now else F.current_timestamp()
        counts = (self.table("fact_flights").groupBy("run_id", "batch_date")
                  .agg(F.count(F.lit(1)).alias("facts")))
        # Every batch of a run gets an audit row for this step, 0 when it staged nothing.
        log = (work.select("run_id", "batch_date", "last_change_id").join(counts, ["run_id", "batch_date"], "left")
               .select("batch_date", F.lit(ANALYTICS_STEP[0]).alias("procedure_name"),
                       F.lit(ANALYTICS_STEP[1]).alias("table_name"),
                       F.coalesce("facts", F.lit(0)).cast("bigint").alias("rows_inserted"),
                       F.lit(None).cast("bigint").alias("rows_updated"), "last_change_id",
                       stamp.alias("log_timestamp"), "run_id"))
        # The log cannot be read and written at once; it has one row per batch.
        self._append_log(self.spark.createDataFrame(log.collect(), log.schema))

    def _add_members(self, name: str, key: str, candidates: DataFrame, natural: list[str], order,
                     attributes: list[str]) -> None:
        existing = self.table(name)
        new = insert_if_absent(existing, candidates, natural, order)
        keyed = assign_keys(new, existing, key, order)
        keyed.select(key, *attributes).write.mode("append").parquet(self.path(name))

    def resolve_fact(self, staged: DataFrame) -> DataFrame:
        """One fact row per staged row; unmatched natural keys leave NULL keys."""
        pas = self.table("dim_passenger").select("passenger_id", "passenger_key")
        pil = self.table("dim_pilot").select("pilot_name", "pilot_key")
        air = self.table("dim_airport").select("airport_name", "airport_key")
        dep = air.select(F.col("airport_name").alias("__dep"), F.col("airport_key").alias("departure_airport_key"))
        arr = air.select(F.col("airport_name").alias("__arr"), F.col("airport_key").alias("arrival_airport_key"))
        return (staged.join(pas, "passenger_id", "left").join(pil, "pilot_name", "left")
                .join(dep, staged["airport_name"] == dep["__dep"], "left")
                .join(arr, staged["arrival_airport"] == arr["__arr"], "left")
                .select("change_id", "passenger_key", "departure_airport_key", "arrival_airport_key",
                        "pilot_key", "departure_date", "flight_status", "ticket_type", "batch_date", "run_id"))

    def fact_view(self, departures: DataFrame | None = None) -> DataFrame:
        """Fact rows with natural keys and the departure airport's continent.

        Given ``departures``, some rows of the airport dimension, only flights that leave from them.
        """
        air = self.table("dim_airport")
        dep = (air if departures is None else departures).select(F.col("airport_key").alias("departure_airport_key"),
                         F.col("airport_name").alias("departure_airport"),
                         F.col("continent").alias("departure_continent"))
        fact = self.table("fact_flights").join(dep, "departure_airport_key", "left" if departures is None else "inner")
        arr = air.select(F.col("airport_key").alias("arrival_airport_key"),
                         F.col("airport_name").alias("arrival_airport"))
        return (fact.join(self.table("dim_passenger").select("passenger_key", "passenger_id"),
                          "passenger_key", "left")
                .join(self.table("dim_pilot").select("pilot_key", "pilot_name"), "pilot_key", "left")
                .join(arr, "arrival_airport_key", "left")
                .select("change_id", "passenger_id", "departure_airport", "arrival_airport", "pilot_name",
                        "departure_date", "flight_status", "ticket_type", "departure_continent"))

    def run(self, feed: DataFrame, now: dt.datetime | None = None) -> None:
        """One scheduled run: stage pending changes, then load the star schema."""
        self.raw_to_staging(feed, now)
        self.staging_to_analytics(now)


def flight_state_as_of(feed: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The raw table at ``as_of``: per row_index the latest change decides (INSERT after DELETE)."""
    # Repeated deliveries of a change are identical rows, so filtering before the
    # deduplication is equivalent and lets the time filter reach the Parquet scan.
    changes = distinct_changes(feed.where(F.col("change_ts") <= utc_time(as_of)))
    action_rank = F.when(F.col("change_action") == "INSERT", 1).otherwise(0)
    history = changes.select("row_index", "change_ts", action_rank.alias("action_rank"), "change_id",
                             "change_action", "passenger_id", "departure_date", "flight_status")
    state = state_as_of(history, ["row_index"],
                        [F.col("change_ts"), F.col("action_rank"), F.col("change_id")],
                        F.col("change_action") == "INSERT")
    return state.select("row_index", "passenger_id", "departure_date", "flight_status")


def flight_snapshot(spark: SparkSession, feed: DataFrame, path: str,
                    as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Save the table as of ``as_of`` as its own table (fixed once written)."""
    flight_state_as_of(feed, as_of).write.parquet(path)
    return spark.read.parquet(path)


def flight_feed_violations(feed: DataFrame) -> DataFrame:
    """Not-null and domain audit of distinct changes: one row per change and broken rule."""
    rules = [
        ("notnull:departure_date", F.col("departure_date").isNull()),
        ("range:age", F.col("age").isNull() | ~F.col("age").between(0, 120)),
        ("domain:change_action", ~F.coalesce(F.col("change_action").isin("INSERT", "DELETE"), F.lit(False))),
        ("domain:arrival_airport", F.col("arrival_airport").isNull() | (F.col("arrival_airport") == "0")),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules]),
                      lambda r: r.isNotNull())
    return distinct_changes(feed).select("change_id", F.explode(broken).alias("rule"))


_WAREHOUSES: dict[tuple[str, str, str], FlightWarehouse] = {}


def loaded_warehouse(spark: SparkSession, folder: str) -> FlightWarehouse:
    """Warehouse after one run over ``<folder>/flight_feed``, built once per session."""
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), table_version(spark, folder, "flight_feed"))
    if key not in _WAREHOUSES:
        wh = FlightWarehouse(spark, new_output_dir(spark, "flights"))
        wh.run(read_table(spark, folder, "flight_feed"))
        _WAREHOUSES[key] = wh
    return _WAREHOUSES[key]


def run_flights_feed_to_staging(spark: SparkSession, folder: str) -> DataFrame:
    staged = loaded_warehouse(spark, folder).table("staged_archive")
    return staged.select("change_id", "batch_date", "row_index", "passenger_id", "departure_date",
                         "flight_status")


def run_flights_star_load(spark: SparkSession, folder: str) -> DataFrame:
    return loaded_warehouse(spark, folder).fact_view()


def run_flights_etl_log(spark: SparkSession, folder: str) -> DataFrame:
    return loaded_warehouse(spark, folder).log().select(
        "batch_date", "procedure_name", "table_name", "rows_inserted", "rows_updated")


def flights_for_role(warehouse: FlightWarehouse, grants: DataFrame, role: str) -> DataFrame:
    """Fact rows whose departure continent ``role`` may see; the few airports are filtered, then joined."""
    if role == ADMIN_ROLE:
        return warehouse.fact_view()
    return warehouse.fact_view(rows_for_role(warehouse.table("dim_airport"), grants, role, "continent"))


def run_flights_for_role(spark: SparkSession, folder: str, role: str = "ANALYST_EU") -> DataFrame:
    return flights_for_role(loaded_warehouse(spark, folder), read_table(spark, folder, "access_grants"), role)


def run_flight_state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return flight_state_as_of(read_table(spark, folder, "flight_feed"))


def run_flight_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return flight_snapshot(spark, read_table(spark, folder, "flight_feed"),
                           new_output_dir(spark, "flight_snapshot"))


def run_flight_feed_violations(spark: SparkSession, folder: str) -> DataFrame:
    return flight_feed_violations(read_table(spark, folder, "flight_feed"))


def daily_status_counts(warehouse: FlightWarehouse) -> DataFrame:
    """Fact rows per batch date and flight status."""
    return (warehouse.table("fact_flights").groupBy("batch_date", "flight_status")
            .agg(F.count(F.lit(1)).alias("flights")))


def run_flights_daily_status(spark: SparkSession, folder: str) -> DataFrame:
    return daily_status_counts(loaded_warehouse(spark, folder))


def passenger_history(state: DataFrame) -> DataFrame:
    """Per passenger in an as-of state: flights and the first and last departure dates."""
    return (state.where(F.col("passenger_id").isNotNull()).groupBy("passenger_id")
            .agg(F.count(F.lit(1)).alias("flights"), F.min("departure_date").alias("first_departure"),
                 F.max("departure_date").alias("last_departure")))


def run_flights_passenger_history(spark: SparkSession, folder: str) -> DataFrame:
    return passenger_history(flight_state_as_of(read_table(spark, folder, "flight_feed")))
