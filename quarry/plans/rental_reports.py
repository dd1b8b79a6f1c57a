"""Reports, views and per-key functions over the typed rental tables.

Every function takes a ``RentalTables`` (see ``rental_load``) and returns a
lazy DataFrame.  Large inputs (rentals, payments) are aggregated down to one
row per film or inventory copy *before* they meet the fan-out joins to cast
and category tables, so the wide joins run on pre-aggregated rows and a
popular film does not multiply the shuffled volume.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import utc_time
from quarry.functions.text import capitalize_first, term_positions
from quarry.operators.relational import numbered_top_k, rows_at_group_max, top_n_with_ties
from quarry.plans.rental_load import RentalTables

MONEY = "decimal(18,2)"

# Stop words dropped from film search terms.
SEARCH_STOP_WORDS = ["a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in",
                     "is", "it", "of", "on", "or", "the", "to", "with"]

# Ratings allowed by the film table's domain.
FILM_RATINGS = ["G", "PG", "PG-13", "R", "NC-17"]


def _revenue_per_film(t: RentalTables) -> DataFrame:
    """Payment amounts summed per film: payment -> rental -> inventory copy."""
    per_rental = t.payment.groupBy("rental_id").agg(F.sum("amount").alias("amount"))
    per_copy = (per_rental.join(t.rental.select("rental_id", "inventory_id"), "rental_id")
                .groupBy("inventory_id").agg(F.sum("amount").alias("amount")))
    return (per_copy.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
            .groupBy("film_id").agg(F.sum("amount").alias("amount")))


def sales_by_category(t: RentalTables) -> DataFrame:
    """Total payments per category name; a payment counts once per category row of its film."""
    film_cat = t.film_category.select("film_id", "category_id").join(
        t.category.select("category_id", F.col("name").alias("category")), "category_id")
    return (_revenue_per_film(t).join(film_cat, "film_id")
            .groupBy("category")
            .agg(F.sum("amount").cast(MONEY).alias("total_sales")))


def top_revenue_category(t: RentalTables) -> DataFrame:
    """The category with the highest revenue; ties go to the smaller name."""
    return (sales_by_category(t)
            .select(F.col("category").alias("category_name"),
                    F.col("total_sales").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc(), F.col("category_name").asc())
            .limit(1))


def films_per_category(t: RentalTables) -> DataFrame:
    return (t.film_category.join(t.category.select("category_id", "name"), "category_id")
            .groupBy(F.col("name").alias("category_name"))
            .agg(F.count(F.lit(1)).alias("film_count")))


def most_rented_actors(t: RentalTables, k: int = 10) -> DataFrame:
    """Top k actors by (rental, cast row) pairs, ties by actor_id."""
    rentals_per_film = (t.rental.select("inventory_id")
                        .groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
                        .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
                        .groupBy("film_id").agg(F.sum("n").alias("n")))
    per_actor = (t.film_actor.select("actor_id", "film_id").join(rentals_per_film, "film_id")
                 .groupBy("actor_id").agg(F.sum("n").cast("bigint").alias("rental_count")))
    top = numbered_top_k(per_actor, [F.col("rental_count").desc(), F.col("actor_id").asc()], k)
    return (top.join(t.actor.select("actor_id", "first_name", "last_name"), "actor_id", "left")
            .select("rank", "actor_id", "first_name", "last_name", "rental_count"))


def films_without_inventory(t: RentalTables) -> DataFrame:
    return t.film.join(t.inventory.select("film_id"), "film_id", "left_anti").select(
        "film_id", "title")


def top_actors_in_category(t: RentalTables, category: str = "Children", n: int = 3) -> DataFrame:
    """Actors ranked by film count in one category, gaps after ties, all with rank <= n."""
    films = (t.film_category.join(t.category.where(F.col("name") == category)
                                  .select("category_id"), "category_id", "left_semi")
             .select("film_id"))
    counts = (t.film_actor.join(films, "film_id", "left_semi")
              .groupBy("actor_id").agg(F.count(F.lit(1)).alias("film_count")))
    ranked = top_n_with_ties(counts, "film_count", n)
    return (ranked.join(t.actor.select("actor_id", "first_name", "last_name"), "actor_id", "left")
            .select("actor_id", "first_name", "last_name", "film_count",
                    F.col("rank").cast("int").alias("rank")))


def _customer_city(t: RentalTables) -> DataFrame:
    return (t.customer.select("customer_id", "address_id", "active")
            .join(t.address.select("address_id", "city_id"), "address_id")
            .join(t.city.select("city_id", "city"), "city_id"))


def city_activity(t: RentalTables) -> DataFrame:
    return (_customer_city(t).groupBy("city")
            .agg(F.count_if(F.col("active") == 1).alias("active_customers"),
                 F.count_if(F.col("active") == 0).alias("inactive_customers")))


def city_group(city):
    """starts_with_a wins over has_dash; everything else is none."""
    return (F.when(F.lower(F.substring(city, 1, 1)) == "a", F.lit("starts_with_a"))
            .when(city.contains("-"), F.lit("has_dash"))
            .otherwise(F.lit("none")))


def top_category_by_city_group(t: RentalTables) -> DataFrame:
    """Per city group, the categories with the most allowed rental days rented."""
    groups = _customer_city(t).select("customer_id", city_group(F.col("city")).alias("city_group"))
    per_film = (t.rental.select("customer_id", "inventory_id")
                .join(groups, "customer_id")
                .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("city_group", "film_id").agg(F.count(F.lit(1)).alias("n")))
    totals = (per_film.join(t.film.select("film_id", "rental_duration"), "film_id")
              .join(t.film_category.select("film_id", "category_id"), "film_id")
              .join(t.category.select("category_id", F.col("name").alias("category_name")),
                    "category_id")
              .groupBy("city_group", "category_name")
              .agg(F.sum(F.col("n") * F.col("rental_duration")).cast("bigint")
                   .alias("total_duration_days")))
    return rows_at_group_max(totals, ["city_group"], "total_duration_days").select(
        "city_group", "category_name", "total_duration_days")


def film_search_terms(t: RentalTables) -> DataFrame:
    """Terms of title + description with 1-based positions, stop words removed."""
    text = F.concat_ws(" ", F.col("title"), F.coalesce(F.col("description"), F.lit("")))
    return term_positions(t.film.select("film_id", text.alias("text")), "film_id", "text",
                          SEARCH_STOP_WORDS)


def _sorted_join(entries, sort_key, value, sep=", "):
    """Join ``value`` of collected structs ordered by ``sort_key``."""
    return F.array_join(F.transform(F.array_sort(entries), lambda e: e[value]), sep)


def actor_info(t: RentalTables) -> DataFrame:
    """Per actor: 'Category: title, title, Category: ...'; NULL with no categorized films."""
    titled = (t.film_actor.select("actor_id", "film_id").distinct()
              .join(t.film.select("film_id", "title"), "film_id")
              .join(t.film_category.select("film_id", "category_id"), "film_id")
              .join(t.category.select("category_id", F.col("name").alias("category")),
                    "category_id")
              .select("actor_id", "category", "title").distinct())
    per_category = (titled.groupBy("actor_id", "category")
                    .agg(F.array_join(F.array_sort(F.collect_set("title")), ", ").alias("titles"))
                    .select("actor_id", F.struct(
                        "category",
                        F.concat(F.col("category"), F.lit(": "), F.col("titles")).alias("entry"))
                        .alias("e")))
    per_actor = per_category.groupBy("actor_id").agg(
        _sorted_join(F.collect_set("e"), "category", "entry").alias("film_info"))
    return (t.actor.select("actor_id", "first_name", "last_name")
            .join(per_actor, "actor_id", "left"))


def _address_parts(t: RentalTables) -> DataFrame:
    return (t.address.select("address_id", "address", "postal_code", "phone", "city_id")
            .join(t.city.select("city_id", "city", "country_id"), "city_id")
            .join(t.country.select("country_id", "country"), "country_id"))


def customer_list(t: RentalTables) -> DataFrame:
    return (t.customer.join(_address_parts(t), "address_id")
            .select(F.col("customer_id").alias("id"),
                    F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
                    "address", F.col("postal_code").alias("zip_code"), "phone", "city", "country",
                    F.when(F.col("activebool"), F.lit("active")).otherwise(F.lit("")).alias("notes"),
                    F.col("store_id").alias("sid")))


def staff_list(t: RentalTables) -> DataFrame:
    return (t.staff.join(_address_parts(t), "address_id")
            .select(F.col("staff_id").alias("id"),
                    F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
                    "address", F.col("postal_code").alias("zip_code"), "phone", "city", "country",
                    F.col("store_id").alias("sid")))


def _film_list(t: RentalTables, actor_entry) -> DataFrame:
    cast = (t.film_actor.select("film_id", "actor_id")
            .join(t.actor.select("actor_id", "first_name", "last_name"), "actor_id")
            .groupBy("film_id")
            .agg(F.collect_list(F.struct("last_name", "first_name", "actor_id",
                                         actor_entry.alias("entry"))).alias("cast")))
    return (t.film.select("film_id", "title", "description", "rental_rate", "length", "rating")
            .join(t.film_category.select("film_id", "category_id"), "film_id")
            .join(t.category.select("category_id", F.col("name").alias("category")), "category_id")
            .join(cast, "film_id")
            .select(F.col("film_id").alias("fid"), "title", "description", "category",
                    F.col("rental_rate").alias("price"), F.col("length").cast("int").alias("length"),
                    "rating", _sorted_join(F.col("cast"), "last_name", "entry").alias("actors")))


def film_list(t: RentalTables) -> DataFrame:
    return _film_list(t, F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")))


def film_list_capitalized(t: RentalTables) -> DataFrame:
    return _film_list(t, F.concat(capitalize_first(F.col("first_name")),
                                  capitalize_first(F.col("last_name"))))


def sales_by_store(t: RentalTables) -> DataFrame:
    """Payments credited to the store that holds the rented copy."""
    per_rental = t.payment.groupBy("rental_id").agg(F.sum("amount").alias("amount"))
    per_store = (per_rental.join(t.rental.select("rental_id", "inventory_id"), "rental_id")
                 .join(t.inventory.select("inventory_id", "store_id"), "inventory_id")
                 .groupBy("store_id").agg(F.sum("amount").cast(MONEY).alias("total_sales")))
    location = (t.store.select("store_id", "manager_staff_id", "address_id")
                .join(_address_parts(t).select("address_id", "city", "country"), "address_id", "left")
                .join(t.staff.select(F.col("staff_id").alias("manager_staff_id"),
                                     F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
                                     .alias("manager")), "manager_staff_id", "left"))
    return (per_store.join(location, "store_id", "left")
            .select("store_id", F.concat(F.col("city"), F.lit(","), F.col("country")).alias("store"),
                    "manager", "total_sales"))


def _open_copies(t: RentalTables) -> DataFrame:
    return t.rental.where(F.col("return_date").isNull()).select("inventory_id").distinct()


def inventory_in_stock(t: RentalTables) -> DataFrame:
    """Every copy: in stock unless one of its rentals has no return date."""
    open_ids = _open_copies(t).withColumn("out", F.lit(True))
    return (t.inventory.select("inventory_id").join(open_ids, "inventory_id", "left")
            .select("inventory_id", F.col("out").isNull().alias("in_stock")))


def film_in_stock(t: RentalTables) -> DataFrame:
    return (t.inventory.join(_open_copies(t), "inventory_id", "left_anti")
            .select("film_id", "store_id", "inventory_id"))


def film_not_in_stock(t: RentalTables) -> DataFrame:
    return (t.inventory.join(_open_copies(t), "inventory_id", "left_semi")
            .select("film_id", "store_id", "inventory_id"))


def inventory_held_by_customer(t: RentalTables) -> DataFrame:
    """Customer on the latest open rental of each copy (ties: larger rental_id)."""
    return (t.rental.where(F.col("return_date").isNull())
            .groupBy("inventory_id")
            .agg(F.max_by("customer_id", F.struct("rental_date", "rental_id")).alias("customer_id")))


def customer_balance(t: RentalTables, as_of: dt.datetime = dt.datetime(2024, 9, 1)) -> DataFrame:
    """Fees plus whole overdue days minus payments, all up to ``as_of`` (UTC)."""
    cutoff = utc_time(as_of)
    rentals = (t.rental.where(F.col("rental_date") <= cutoff)
               .select("customer_id", "inventory_id", "rental_date", "return_date")
               .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
               .join(t.film.select("film_id", "rental_rate", "rental_duration"), "film_id"))
    days = F.floor((F.unix_seconds("return_date") - F.unix_seconds("rental_date")) / 86400)
    overdue = F.when(F.col("return_date").isNotNull(),
                     F.greatest(days - F.col("rental_duration"), F.lit(0)))
    charges = rentals.groupBy("customer_id").agg(
        F.sum("rental_rate").alias("fees"), F.sum(overdue).alias("overdue"))
    paid = (t.payment.where(F.col("payment_date") <= cutoff)
            .groupBy("customer_id").agg(F.sum("amount").alias("paid")))
    zero = F.lit(0)
    balance = (F.coalesce("fees", zero).cast(MONEY) + F.coalesce("overdue", zero).cast(MONEY)
               - F.coalesce("paid", zero).cast(MONEY))
    return (t.customer.select("customer_id").distinct()
            .join(charges, "customer_id", "left").join(paid, "customer_id", "left")
            .select("customer_id", balance.cast(MONEY).alias("balance")))


def rewards_report(t: RentalTables, min_count: int = 7, min_amount: Decimal = Decimal("20.00"),
                   as_of: dt.date = dt.date(2024, 6, 15)) -> DataFrame:
    """Customers above both thresholds in the calendar month three months before ``as_of``."""
    if min_count == 0 or Decimal(min_amount) == 0:
        raise ValueError("rewards thresholds must be non-zero")
    start = F.trunc(F.add_months(F.lit(as_of), -3), "month")
    end = F.last_day(start)
    # First to last day inclusive, as a half-open timestamp range the scan can filter on.
    in_month = ((F.col("payment_date") >= start.cast("timestamp"))
                & (F.col("payment_date") < F.date_add(end, 1).cast("timestamp")))
    qualifying = (t.payment.where(in_month)
                  .groupBy("customer_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
                  .where((F.col("n") > min_count) & (F.col("total") > F.lit(Decimal(min_amount)))))
    return t.customer.join(qualifying.select("customer_id"), "customer_id", "left_semi")


def payments_monthly(spark: SparkSession, t: RentalTables, out_dir: str) -> DataFrame:
    """Write payments partitioned by UTC year-month; report volume per month."""
    month = F.date_format("payment_date", "yyyy-MM")
    t.payment.withColumn("month", month).write.partitionBy("month").parquet(out_dir)
    return (spark.read.parquet(out_dir).groupBy("month")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("amount").cast(MONEY).alias("total_amount")))


def late_returns(t: RentalTables) -> DataFrame:
    """Per customer: rentals returned after their allowed days, and the whole overdue days."""
    days = F.floor((F.unix_seconds("return_date") - F.unix_seconds("rental_date")) / 86400)
    overdue = days - F.col("rental_duration")
    returned = (t.rental.where(F.col("return_date").isNotNull())
                .select("customer_id", "inventory_id", "rental_date", "return_date")
                .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
                .join(t.film.select("film_id", "rental_duration"), "film_id")
                .where(overdue > 0))
    return returned.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("late_rentals"), F.sum(overdue).cast("bigint").alias("overdue_days"))


def revenue_by_month_and_store(payments_by_month: DataFrame, t: RentalTables,
                               months: list[str] | None = None) -> DataFrame:
    """Payments per month and store holding the rented copy, from month-partitioned payments.

    A month list becomes a filter on the partition column, so only those
    months' files are read.
    """
    payments = payments_by_month if months is None else payments_by_month.where(F.col("month").isin(months))
    per_rental = payments.groupBy("month", "rental_id").agg(F.count(F.lit(1)).alias("n"),
                                                            F.sum("amount").alias("amount"))
    return (per_rental.join(t.rental.select("rental_id", "inventory_id"), "rental_id")
            .join(t.inventory.select("inventory_id", "store_id"), "inventory_id")
            .groupBy("month", "store_id")
            .agg(F.sum("n").cast("bigint").alias("payments"), F.sum("amount").cast(MONEY).alias("total_amount")))


def constraint_violations(t: RentalTables, tables: list[str]) -> DataFrame:
    """Key, reference, not-null and domain audit of the loaded rental tables.

    Each table is scanned once for its row rules (key not null, key unique,
    film domains and required columns); each reference is one anti join.
    """
    from quarry.operators.quality import reference_violations, row_rule_violations
    parts = []
    for name in tables:
        df = getattr(t, name)
        key = f"{name}_id"
        rules = [(f"notnull:{key}", F.col(key).isNull())] if key in df.columns else []
        if name == "film":
            rules += [("domain:rating", F.col("rating").isNotNull() & ~F.col("rating").isin(FILM_RATINGS)),
                      ("domain:release_year", F.col("release_year").isNotNull()
                       & ~F.col("release_year").between(1901, 2155))]
            rules += [(f"notnull:{c}", F.col(c).isNull())
                      for c in ("rental_rate", "rental_duration", "replacement_cost")]
        if rules or key in df.columns:
            parts.append(row_rule_violations(df, name, rules, key if key in df.columns else None))
    references = [("rental", "inventory_id", "inventory"), ("rental", "customer_id", "customer"),
                  ("inventory", "film_id", "film"), ("film_actor", "film_id", "film"),
                  ("film_category", "film_id", "film"), ("payment", "rental_id", "rental"),
                  ("customer", "address_id", "address"), ("address", "city_id", "city")]
    for child, column, parent in references:
        if child in tables and parent in tables:
            parts.append(reference_violations(getattr(t, child), child, column,
                                              getattr(t, parent), column))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def store_utilisation(t: RentalTables) -> DataFrame:
    """Per store and month the share of its copies rented at least once.

    Every store with copies has a row for every month in which any store rented one.
    """
    copies = t.inventory.where(F.col("store_id").isNotNull()).select("store_id", "inventory_id").distinct()
    rented = (t.rental.where(F.col("rental_date").isNotNull())
              .select("inventory_id", F.date_format("rental_date", "yyyy-MM").alias("month")).distinct()
              .join(copies, "inventory_id").groupBy("store_id", "month").agg(F.count("*").alias("rented_copies")))
    stores = copies.groupBy("store_id").agg(F.count("*").alias("copies"))
    # One array of months goes to each store, which has one row here.
    months = rented.agg(F.array_sort(F.collect_set("month"))).scalar()
    return (stores.select("store_id", F.explode(months).alias("month"), "copies")
            .join(rented, ["store_id", "month"], "left")
            .select("store_id", "month", "copies", F.coalesce("rented_copies", F.lit(0)).alias("rented_copies"),
                    (F.coalesce("rented_copies", F.lit(0)) / F.col("copies")).alias("utilisation")))
