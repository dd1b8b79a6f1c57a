"""Salary survey reports: statistics, titles, per-level winners, CSV round trip.

Per-level winners use partial aggregation (``max``/``max_by``), never a window
over a whole level, so the largest level costs no more than the smallest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import global_row_number
from quarry.operators.relational import last_per_key
from quarry.operators.stats import approx_quantiles
from quarry.session import new_output_dir
from quarry.sources.files import csv_strings, csv_write
from quarry.sources.tables import read_table

SALARY_SCHEMA = ("work_year INT, experience_level STRING, employment_type STRING, job_title STRING, "
                 "salary BIGINT, salary_currency STRING, salary_in_usd BIGINT, "
                 "employee_residence STRING, remote_ratio INT, company_location STRING, "
                 "company_size STRING")
# Level codes recoded by the round-trip report; other levels become NULL.
LEVEL_NAMES = {"MI": "middle", "SE": "senior"}
QUANTILE_PROBS = [0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9]


def salary_stats(salaries: DataFrame) -> DataFrame:
    return salaries.agg(F.count(F.lit(1)).alias("rows"),
                        F.avg("salary_in_usd").alias("mean_salary_in_usd"),
                        F.max("salary_in_usd").alias("max_salary_in_usd"))


def job_titles(salaries: DataFrame) -> DataFrame:
    titles = salaries.select("job_title").distinct()
    n = titles.agg(F.count(F.lit(1)))
    return titles.select("job_title", n.scalar().alias("n_titles"))


def salary_by_title(salaries: DataFrame) -> DataFrame:
    per_title = (salaries.groupBy("job_title")
                 .agg(F.avg("salary_in_usd").alias("avg_salary"),
                      F.min("salary_in_usd").alias("min_salary"),
                      F.max("salary_in_usd").alias("max_salary")))
    numbered = global_row_number(per_title, [F.col("avg_salary").desc_nulls_last(),
                                             F.col("job_title").asc()], "row_id")
    return numbered.select(F.col("row_id").cast("int").alias("row_id"), "job_title",
                           "avg_salary", "min_salary", "max_salary")


def top_earner_per_level(salaries: DataFrame) -> DataFrame:
    paid = salaries.where(F.col("salary_in_usd").isNotNull())
    return last_per_key(paid, ["experience_level"], [F.col("salary_in_usd")])


def best_paid_per_level(salaries: DataFrame) -> DataFrame:
    """Per level the largest salary and the least residence of those who earn it."""
    per_salary = (salaries.where(F.col("salary_in_usd").isNotNull())
                  .groupBy("experience_level", "salary_in_usd").agg(F.min("employee_residence").alias("residence")))
    return per_salary.groupBy("experience_level").agg(
        F.max("salary_in_usd").alias("biggest_salary"),
        F.max_by("residence", "salary_in_usd").alias("employee_residence"))


def recode_levels(salaries: DataFrame) -> DataFrame:
    level = None
    for code, name in LEVEL_NAMES.items():
        cond = F.col("experience_level") == code
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return salaries.withColumn("level", level)


def best_paid_round_trip(spark: SparkSession, salaries: DataFrame, path: str) -> DataFrame:
    """Recode, write headered CSV, read it back as text and cast, then take the best-paid row."""
    csv_write(recode_levels(salaries), path)
    text = csv_strings(spark, path)
    typed = text.select(*[F.col(f.split()[0]).cast(f.split()[1]).alias(f.split()[0])
                          for f in SALARY_SCHEMA.split(", ")], F.col("level"))
    kept = typed.where(F.col("level").isNotNull() & F.col("salary_in_usd").isNotNull())
    top = kept.agg(F.max("salary_in_usd").alias("m"))
    ties = kept.where(F.col("salary_in_usd") == top.scalar())
    return ties.agg(F.min("level").alias("level"), F.max("salary_in_usd").alias("salary_in_usd"),
                    F.min("employee_residence").alias("employee_residence"),
                    F.count(F.lit(1)).alias("n_tied"))


def salary_quantiles_approx(salaries: DataFrame) -> DataFrame:
    q = approx_quantiles(salaries, "salary_in_usd", QUANTILE_PROBS, by=["experience_level"])
    return q.select("experience_level", "p", F.col("value").cast("bigint").alias("value"))


def _salaries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "salaries")


def run_salaries_read_typed(spark: SparkSession, folder: str) -> DataFrame:
    return salary_stats(_salaries(spark, folder))


def run_job_titles(spark: SparkSession, folder: str) -> DataFrame:
    return job_titles(_salaries(spark, folder))


def run_salary_by_title(spark: SparkSession, folder: str) -> DataFrame:
    return salary_by_title(_salaries(spark, folder))


def run_top_earner_per_level(spark: SparkSession, folder: str) -> DataFrame:
    return top_earner_per_level(_salaries(spark, folder))


def run_best_paid_per_level(spark: SparkSession, folder: str) -> DataFrame:
    return best_paid_per_level(_salaries(spark, folder))


def run_best_paid_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return best_paid_round_trip(spark, _salaries(spark, folder),
                                new_output_dir(spark, "salaries_recoded_csv"))


def run_salary_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return salary_quantiles_approx(_salaries(spark, folder))
