"""Rental database jobs: dump load and audits, reports, views and stock functions.

Each ``run_*`` reads ``rental_dump`` from the folder, loads it into typed tables
once per session (``rental_load.load_dump_cached``) and evaluates its report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import rental_load as load
from quarry.plans import rental_reports as reports
from quarry.session import new_output_dir
from quarry.sources.tables import materialize, read_table

AUDITED_TABLES = ["language", "country", "city", "actor", "category", "staff", "store", "address",
                  "customer", "film", "film_actor", "film_category", "inventory", "rental", "payment"]


def _tables(spark: SparkSession, folder: str) -> load.RentalTables:
    return load.rental_tables(spark, folder)


def run_rental_dump_load(spark: SparkSession, folder: str) -> DataFrame:
    return load.load_summary(spark, load.load_dump_cached(spark, folder))


def run_rental_dump_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return load.dump_rejects(spark, load.load_dump_cached(spark, folder))


def run_rental_input_status(spark: SparkSession, folder: str) -> DataFrame:
    loaded = load.load_dump_cached(spark, folder)
    return load.input_status(spark, read_table(spark, folder, "rental_dump"), loaded)


def run_rental_payments_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payments_monthly(spark, _tables(spark, folder),
                                    new_output_dir(spark, "payments_by_month"))


def run_rental_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    present = [name for name in AUDITED_TABLES if name in t.load.tables]
    return reports.constraint_violations(t, present)


def run_films_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.films_per_category(_tables(spark, folder))


def run_most_rented_actors(spark: SparkSession, folder: str) -> DataFrame:
    return reports.most_rented_actors(_tables(spark, folder))


def run_top_revenue_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_revenue_category(_tables(spark, folder))


def run_films_without_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return reports.films_without_inventory(_tables(spark, folder))


def run_top_actors_in_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_actors_in_category(_tables(spark, folder))


def run_city_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_activity(_tables(spark, folder))


def run_top_category_by_city_group(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_category_by_city_group(_tables(spark, folder))


def run_film_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    return reports.film_search_terms(_tables(spark, folder))


def run_actor_info(spark: SparkSession, folder: str) -> DataFrame:
    return reports.actor_info(_tables(spark, folder))


def run_customer_list(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_list(_tables(spark, folder))


def run_film_list(spark: SparkSession, folder: str) -> DataFrame:
    return reports.film_list(_tables(spark, folder))


def run_film_list_capitalized(spark: SparkSession, folder: str) -> DataFrame:
    return reports.film_list_capitalized(_tables(spark, folder))


def run_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per category, stored as a table (the materialized view) and read back."""
    return materialize(reports.sales_by_category(_tables(spark, folder)),
                       new_output_dir(spark, "sales_by_category"))


def run_sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_store(_tables(spark, folder))


def run_staff_list(spark: SparkSession, folder: str) -> DataFrame:
    return reports.staff_list(_tables(spark, folder))


def run_inventory_in_stock(spark: SparkSession, folder: str) -> DataFrame:
    return reports.inventory_in_stock(_tables(spark, folder))


def run_film_in_stock(spark: SparkSession, folder: str) -> DataFrame:
    return reports.film_in_stock(_tables(spark, folder))


def run_film_not_in_stock(spark: SparkSession, folder: str) -> DataFrame:
    return reports.film_not_in_stock(_tables(spark, folder))


def run_inventory_held_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return reports.inventory_held_by_customer(_tables(spark, folder))


def run_customer_balance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_balance(_tables(spark, folder))


def run_rewards_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rewards_report(_tables(spark, folder))


def run_rental_revenue_by_month_and_store(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    path = new_output_dir(spark, "payments_by_month")
    reports.payments_monthly(spark, t, path)
    return reports.revenue_by_month_and_store(spark.read.parquet(path), t)


def run_rental_late_returns(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_returns(_tables(spark, folder))


def run_rental_store_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_utilisation(_tables(spark, folder))
