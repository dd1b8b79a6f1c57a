"""When rental copies were out, and which films and customers go together.

Whole intervals are never compared with each other.  Every rental adds one copy
at its start and takes it away at its end, and a running total over these events
tells how many are out.  The totals run across tasks, so a film or copy with
very many rentals is no bottleneck.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.dates import utc_time
from quarry.operators.ordering import running_total
from quarry.plans.rental_load import RentalTables, rental_tables

#: Films of one customer that are paired in one task.
FILMS_A_TASK = 1_000


def _switches(events: DataFrame, by: list[str], full: Column) -> DataFrame:
    """Times at which the running total of ``change`` reaches ``full`` (``change`` 1) or leaves it (-1)."""
    level = running_total(events, by, "at", "change", "level")
    now, before = F.col("level") >= full, F.col("level") - F.col("change") >= full
    return level.where(now != before).withColumn("change", F.when(now, 1).otherwise(-1)).drop("level")


def film_stockouts(t: RentalTables, as_of: dt.datetime = dt.datetime(2024, 9, 1)) -> DataFrame:
    """Per film and store, the periods up to ``as_of`` (UTC) in which all copies were out at once."""
    shelf = ["film_id", "store_id"]
    inventory = t.inventory.select("inventory_id", *shelf).where(
        F.col("film_id").isNotNull() & F.col("store_id").isNotNull()).distinct()
    until = utc_time(as_of)
    rentals = (t.rental.select("inventory_id", "rental_date", F.least(F.coalesce("return_date", until), until).alias("end"))
               .where(F.col("rental_date") < F.col("end")).join(inventory, "inventory_id"))
    borders = F.inline(F.array(F.struct(F.col("rental_date").alias("at"), F.lit(1).alias("change")),
                               F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))

    def summed(events: DataFrame, *keys: str) -> DataFrame:
        return events.groupBy(*keys, "at").agg(F.sum("change").alias("change")).where("change != 0")

    # Rentals of one copy may overlap, so first find when each copy was out at all.
    copies = _switches(summed(rentals.select("inventory_id", *shelf, borders), "inventory_id", *shelf),
                       ["inventory_id"], F.lit(1))
    stock = inventory.groupBy(*shelf).agg(F.count("*").alias("copies"))
    out = _switches(summed(copies, *shelf).join(stock, shelf), shelf, F.col("copies"))
    # A period is the start with its number and the end that follows it.
    numbered = running_total(out.withColumn("starts", F.greatest("change", F.lit(0))), shelf, "at", "starts", "period")
    micros = F.unix_micros("at")
    periods = numbered.groupBy(*shelf, "copies", "period").agg((F.max(micros) - F.min(micros)).alias("length"))
    hours = F.col("length") / F.lit(3_600_000_000)
    return periods.groupBy(*shelf, "copies").agg(F.count("*").alias("periods"), F.sum(hours).alias("hours_out"),
                                                 F.max(hours).alias("longest_hours")).select(
        *shelf, "copies", "periods", "hours_out", "longest_hours")


def films_rented_together(t: RentalTables, k: int = 5) -> DataFrame:
    """Per film the ``k`` other films that most of the same customers rented, with their share.

    A customer's films are dealt into parts of bounded size.  Each part meets all
    of the customer's films in a task of its own, so one customer who rented
    everything does not hold up the rest.
    """
    rented = (t.rental.where(F.col("customer_id").isNotNull()).select("customer_id", "inventory_id")
              .join(t.inventory.select("inventory_id", "film_id"), "inventory_id").where(F.col("film_id").isNotNull())
              .select("customer_id", "film_id").distinct())
    parts = rented.groupBy("customer_id").agg(F.ceil(F.count("*") / FILMS_A_TASK).cast("int").alias("parts"))
    dealt = rented.join(parts, "customer_id")
    one = dealt.select("customer_id", F.col("film_id").alias("a"), F.pmod(F.hash("film_id"), "parts").alias("part"))
    all_ = dealt.select("customer_id", F.col("film_id").alias("b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = (one.join(all_, ["customer_id", "part"]).where("a < b").groupBy("a", "b")
             .agg(F.count("*").alias("customers_both")))
    partners = pairs.select(F.inline(F.array(
        *[F.struct(F.col(x).alias("film_id"), F.col(y).alias("other_film_id"), "customers_both") for x, y in ("ab", "ba")])))
    best = Window.partitionBy("film_id").orderBy(F.desc("customers_both"), "other_film_id")
    customers = rented.groupBy("film_id").agg(F.count("*").alias("customers"))
    return (partners.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).join(customers, "film_id")
            .select("film_id", "position", "other_film_id", "customers_both",
                    (F.col("customers_both") / F.col("customers")).alias("share")))


def payment_streaks(t: RentalTables) -> DataFrame:
    """Per store its unbroken runs of days with payments, the days missing before each, and which is the longest."""
    days = (t.payment.where(F.col("payment_date").isNotNull()).select("rental_id", F.to_date("payment_date").alias("day"))
            .join(t.rental.select("rental_id", "inventory_id"), "rental_id")
            .join(t.inventory.select("inventory_id", "store_id"), "inventory_id").where(F.col("store_id").isNotNull())
            .select("store_id", "day").distinct())
    number = running_total(days.withColumn("one", F.lit(1)), ["store_id"], "day", "one", "number")
    # Consecutive days move on together with their numbers.
    streaks = number.groupBy("store_id", F.date_sub("day", F.col("number").cast("int")).alias("run")).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").cast("int").alias("days"))
    in_order = Window.partitionBy("store_id").orderBy("first_day")
    longest = Window.partitionBy("store_id")
    return streaks.select(
        "store_id", "first_day", "last_day", "days",
        (F.datediff("first_day", F.lag("last_day").over(in_order)) - 1).alias("days_missing"),
        (F.col("first_day") == F.max_by("first_day", F.struct("days", -F.unix_date("first_day"))).over(longest)).alias("longest"))


def customer_retention(t: RentalTables) -> DataFrame:
    """Per month of a first rental and month since: how many of these customers rented then."""
    month = F.trunc(F.to_date("rental_date"), "month")
    active = (t.rental.where(F.col("customer_id").isNotNull() & F.col("rental_date").isNotNull())
              .select("customer_id", month.alias("month")).distinct())
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    seen = active.join(first, "customer_id").groupBy("cohort", since).agg(F.count("*").alias("returned"))
    size = first.groupBy("cohort").agg(F.count("*").alias("customers"))
    last = active.agg(F.max("month")).scalar()
    months = F.sequence(F.lit(0), F.months_between(last, "cohort").cast("int"))
    return (size.withColumn("months_since", F.explode(months)).join(seen, ["cohort", "months_since"], "left")
            .select(F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since", "customers",
                    F.coalesce("returned", F.lit(0)).alias("returned"),
                    (F.coalesce("returned", F.lit(0)) / F.col("customers")).alias("share")))


def run_film_stockouts(spark: SparkSession, folder: str) -> DataFrame:
    return film_stockouts(rental_tables(spark, folder))


def run_films_rented_together(spark: SparkSession, folder: str) -> DataFrame:
    return films_rented_together(rental_tables(spark, folder))


def run_store_payment_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return payment_streaks(rental_tables(spark, folder))


def run_rental_customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customer_retention(rental_tables(spark, folder))
