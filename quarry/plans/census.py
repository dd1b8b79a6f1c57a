"""Cohort analyses of a census extract.

Shared cleaning (``clean_census``): text values are trimmed, and an income
class written with a trailing dot equals the one without it.  Every report
is one aggregation (partial per task, then merged), so a hot group costs no
more than any other.  Grouped percentiles of age use Spark's ``percentile``,
whose buffer holds one counter per distinct age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from quarry.functions.text import trim_space
from quarry.sources.tables import read_table

HIGH_INCOME = ">50K"
LOW_INCOME = "<=50K"
# Education levels that count as higher education.
HIGHER_EDUCATION = ["Bachelors", "Prof-school", "Assoc-acdm", "Assoc-voc", "Masters", "Doctorate"]
# Marital statuses that count as single.
SINGLE_STATUSES = ["Never-married", "Divorced", "Separated", "Widowed"]
# Age bins: label, inclusive lower bound, exclusive upper bound.
AGE_BINS = [("young", 16, 35), ("adult", 35, 70), ("retiree", 70, 100)]


def clean_census(df: DataFrame) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = trim_space(c)
            if field.name == "salary":
                c = F.regexp_replace(c, r"\.$", "")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def _high():
    return F.col("salary") == HIGH_INCOME


def count_by_sex(census: DataFrame) -> DataFrame:
    return census.groupBy("sex").agg(F.count(F.lit(1)).alias("people"))


def cohort_mean_age(census: DataFrame, sex: str = "Male") -> DataFrame:
    return census.where(F.col("sex") == sex).agg(F.avg("age").cast("double").alias("mean_age"))


def country_percent(census: DataFrame, country: str = "Poland") -> DataFrame:
    known = F.col("native_country").isNotNull() & (F.col("native_country") != "?")
    return census.agg(F.try_divide(
        100.0 * F.count_if(known & (F.col("native_country") == country)),
        F.count_if(known).cast("double")).alias("percent"))


def age_by_income(census: DataFrame) -> DataFrame:
    return (census.where(F.col("salary").isin(LOW_INCOME, HIGH_INCOME)).groupBy("salary")
            .agg(F.avg("age").alias("mean_age"), F.stddev_samp("age").alias("std_age")))


def all_highly_educated(census: DataFrame, levels: list[str] = HIGHER_EDUCATION) -> DataFrame:
    cohort = census.where(_high())
    return cohort.agg(
        F.count(F.lit(1)).alias("cohort_rows"),
        F.coalesce(F.bool_and(F.coalesce(F.col("education").isin(levels), F.lit(False))),
                   F.lit(True)).alias("all_in_levels"))


def age_profile(census: DataFrame, sex: str = "Male") -> DataFrame:
    men = census.where((F.col("sex") == sex) & F.col("age").isNotNull())
    q = F.percentile(F.col("age"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (men.groupBy("race")
            .agg(F.count("age").alias("count"), F.avg("age").alias("mean"),
                 F.stddev_samp("age").alias("std"), F.min("age").alias("min"), q.alias("q"),
                 F.max("age").alias("max"))
            .select("race", "count", "mean", "std", F.col("min").cast("int").alias("min"),
                    F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q75"), F.col("max").cast("int").alias("max")))


def married_vs_single(census: DataFrame) -> DataFrame:
    men = census.where(F.col("sex") == "Male")
    married = F.col("marital_status").startswith("Married")
    single = F.col("marital_status").isin(SINGLE_STATUSES)
    counts = men.agg(F.count_if(married).alias("m"), F.count_if(married & _high()).alias("mh"),
                     F.count_if(single).alias("s"), F.count_if(single & _high()).alias("sh"))
    leader = (F.when(F.col("mh") > F.col("sh"), F.lit("married"))
              .when(F.col("sh") > F.col("mh"), F.lit("single")).otherwise(F.lit("tie")))
    rows = F.array(
        F.struct(F.lit("married").alias("grp"), F.col("m").alias("men"), F.col("mh").alias("high_earners")),
        F.struct(F.lit("single").alias("grp"), F.col("s").alias("men"), F.col("sh").alias("high_earners")))
    return (counts.select(F.inline(rows), leader.alias("leader"))
            .select("grp", "men", "high_earners",
                    F.try_divide(F.col("high_earners").cast("double"), F.col("men").cast("double")).alias("rate"),
                    "leader"))


def longest_hours(census: DataFrame) -> DataFrame:
    top = census.agg(F.max("hours_per_week").alias("m"))
    at_max = census.where(F.col("hours_per_week") == top.scalar())
    return at_max.agg(
        top.scalar().cast("int").alias("max_hours"),
        F.count(F.lit(1)).alias("workers"),
        F.try_divide(F.count_if(_high()).cast("double"), F.count(F.lit(1)).cast("double"))
        .alias("high_earner_share"))


def hours_by_country_income(census: DataFrame) -> DataFrame:
    known = census.where(F.col("native_country").isNotNull() & (F.col("native_country") != "?"))
    return known.groupBy("native_country").agg(
        F.avg(F.when(F.col("salary") == LOW_INCOME, F.col("hours_per_week"))).alias("le_50k"),
        F.avg(F.when(_high(), F.col("hours_per_week"))).alias("gt_50k"))


def age_group(age) -> F.Column:
    expr = None
    for label, lo, hi in AGE_BINS:
        cond = (age >= lo) & (age < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def age_groups(census: DataFrame) -> DataFrame:
    return (census.groupBy(age_group(F.col("age")).alias("age_group"))
            .agg(F.count(F.lit(1)).alias("people")))


def high_earners_by_age_group(census: DataFrame) -> DataFrame:
    """Per age group (zero rows included) high earners, people, rate and the leading group.

    One aggregation pass yields the three groups' counts; the leader is chosen
    among those three rows.
    """
    aggs = []
    for label, lo, hi in AGE_BINS:
        in_bin = (F.col("age") >= lo) & (F.col("age") < hi)
        aggs += [F.count_if(in_bin & _high()).alias(f"{label}_h"), F.count_if(in_bin).alias(f"{label}_n")]
    totals = census.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("ord"), F.lit(label).alias("age_group"),
                              F.col(f"{label}_h").alias("high_earners"),
                              F.col(f"{label}_n").alias("people"))
                     for i, (label, _, _) in enumerate(AGE_BINS)])
    lead = Window.orderBy(F.col("high_earners").desc(), F.col("ord"))
    return (totals.select(F.inline(rows))
            .select("age_group", "high_earners", "people",
                    F.try_divide(F.col("high_earners").cast("double"), F.col("people").cast("double")).alias("rate"),
                    (F.row_number().over(lead) == 1).alias("is_leader")))


def qualifying_occupations(census: DataFrame, max_mean_age: float = 40, min_hours_above: int = 5) -> DataFrame:
    return (census.groupBy("occupation")
            .agg(F.count(F.lit(1)).alias("people"), F.avg("age").alias("mean_age"),
                 F.min("hours_per_week").cast("int").alias("min_hours"))
            .withColumn("qualifies", (F.col("mean_age") <= max_mean_age)
                        & (F.col("min_hours") > min_hours_above)))


def _census(spark: SparkSession, folder: str) -> DataFrame:
    return clean_census(read_table(spark, folder, "census"))


def run_count_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    return count_by_sex(_census(spark, folder))


def run_cohort_mean_age(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_mean_age(_census(spark, folder))


def run_country_percent(spark: SparkSession, folder: str) -> DataFrame:
    return country_percent(_census(spark, folder))


def run_age_by_income(spark: SparkSession, folder: str) -> DataFrame:
    return age_by_income(_census(spark, folder))


def run_all_highly_educated(spark: SparkSession, folder: str) -> DataFrame:
    return all_highly_educated(_census(spark, folder))


def run_age_profile(spark: SparkSession, folder: str) -> DataFrame:
    return age_profile(_census(spark, folder))


def run_married_vs_single(spark: SparkSession, folder: str) -> DataFrame:
    return married_vs_single(_census(spark, folder))


def run_longest_hours(spark: SparkSession, folder: str) -> DataFrame:
    return longest_hours(_census(spark, folder))


def run_hours_by_country_income(spark: SparkSession, folder: str) -> DataFrame:
    return hours_by_country_income(_census(spark, folder))


def run_age_groups(spark: SparkSession, folder: str) -> DataFrame:
    return age_groups(_census(spark, folder))


def run_high_earners_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    return high_earners_by_age_group(_census(spark, folder))


def run_qualifying_occupations(spark: SparkSession, folder: str) -> DataFrame:
    return qualifying_occupations(_census(spark, folder))
