"""Census, calorie and salary statistics against pandas and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from quarry.operators.stats import exact_quantiles
from quarry.plans import calories, census, salaries
from quarry.session import new_output_dir
from quarry.sources.tables import read_table


def close(a, b):
    if a is None or b is None or (isinstance(b, float) and math.isnan(b)):
        return a is None and (b is None or math.isnan(b))
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.fixture(scope="module")
def census_pd(spark, small_dir):
    return census.clean_census(read_table(spark, small_dir, "census")).toPandas()


def test_age_by_income_matches_pandas(spark, small_dir, census_pd):
    got = {r.salary: (r.mean_age, r.std_age)
           for r in census.age_by_income(census.clean_census(read_table(spark, small_dir, "census"))).collect()}
    grouped = census_pd.groupby("salary")["age"]
    for salary, (mean, std) in got.items():
        assert close(mean, grouped.mean()[salary]) and close(std, grouped.std()[salary])


def test_age_profile_matches_pandas(spark, small_dir, census_pd):
    men = census_pd[(census_pd["sex"] == "Male") & census_pd["age"].notna()]
    want = men.groupby("race")["age"].describe()
    got = census.age_profile(census.clean_census(read_table(spark, small_dir, "census"))).collect()
    assert {r.race for r in got} == set(want.index)
    for r in got:
        w = want.loc[r.race]
        assert r["count"] == w["count"] and r["min"] == w["min"] and r["max"] == w["max"]
        for ours, theirs in [(r.mean, w["mean"]), (r.std, w["std"]), (r.q25, w["25%"]),
                             (r.median, w["50%"]), (r.q75, w["75%"])]:
            assert close(ours, theirs)


@pytest.fixture(scope="module")
def calorie_values(spark, mid_dir):
    return calories.calorie_values(read_table(spark, mid_dir, "calorie_lines"))


def test_exact_quantiles_match_numpy(spark, calorie_values):
    values = np.array([r.value for r in calorie_values.collect()])
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = {r.p: r.value for r in exact_quantiles(calorie_values, "value", probs).collect()}
    for p in probs:
        assert close(got[p], float(np.percentile(values, p * 100)))


def test_threshold_profile_matches_numpy(spark, calorie_values):
    values = np.array([r.value for r in calorie_values.collect()])
    row = calories.threshold_profile(calorie_values).first()
    assert row["values"] == len(values)
    assert close(row.mean_minus_threshold, float(values.mean() - 60))
    assert close(row.median, float(np.median(values)))
    assert close(row.share_above, float((values > 60).mean()))
    assert close(row.std_pop, float(values.std()))


def test_approx_quantiles_within_rank_bound(spark, calorie_values):
    values = np.sort(np.array([r.value for r in calorie_values.collect()]))
    n = len(values)
    for r in calories.calorie_quantiles_approx(calorie_values).collect():
        lo = np.searchsorted(values, r.value, side="left")
        hi = np.searchsorted(values, r.value, side="right")
        target = r.p / 100 * n
        assert lo - 0.005 * n <= target <= hi + 0.005 * n


def test_salary_quantiles_within_rank_bound(spark, mid_dir):
    table = read_table(spark, mid_dir, "salaries")
    data = table.toPandas()
    for r in salaries.salary_quantiles_approx(table).collect():
        values = np.sort(data.loc[data["experience_level"] == r.experience_level, "salary_in_usd"].dropna())
        n = len(values)
        lo, hi = np.searchsorted(values, r.value, "left"), np.searchsorted(values, r.value, "right")
        assert lo - 0.01 * n <= r.p * n <= hi + 0.01 * n


def test_top_earner_per_level_is_a_top_row(spark, mid_dir):
    table = read_table(spark, mid_dir, "salaries")
    data = table.toPandas()
    best = data.groupby("experience_level")["salary_in_usd"].max()
    rows = salaries.top_earner_per_level(table).collect()
    assert {r.experience_level: r.salary_in_usd for r in rows} == best.to_dict()
    records = set(map(tuple, data.astype(object).where(data.notna(), None).itertuples(index=False)))
    assert all(tuple(r) in records for r in rows)


def test_round_trip_csv_keeps_values(spark, mid_dir):
    from quarry.sources.files import csv_strings, csv_write

    table = salaries.recode_levels(read_table(spark, mid_dir, "salaries"))
    path = new_output_dir(spark, "test-csv")
    csv_write(table, path)
    back = csv_strings(spark, path).select(*[
        __import__("pyspark.sql.functions", fromlist=["col"]).col(f.name).cast(f.dataType)
        for f in table.schema.fields])
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_census_trailing_dot_and_spaces(spark):
    # Made-up census rows for the test.
    rows = [(30, " Male", ">50K."), (40, "Male ", ">50K"), (50, "Female", "<=50K")]
    df = spark.createDataFrame(rows, "age int, sex string, salary string")
    cleaned = census.clean_census(df)
    assert {r.sex: r.people for r in census.count_by_sex(cleaned).collect()} == {"Male": 2, "Female": 1}
    assert cleaned.where("salary = '>50K'").count() == 2
    groups = {r.age_group: r.people for r in census.age_groups(
        spark.createDataFrame([(a,) for a in [15, 16, 35, 70, 100, None]], "age int")).collect()}
    assert groups == {None: 3, "young": 1, "adult": 1, "retiree": 1}


def test_exact_quantiles_with_a_dominant_value(spark):
    # A third of the values are the same number; quantiles must still interpolate exactly.
    values = [5.0] * 300 + [float(i) for i in range(600)]
    df = spark.createDataFrame([(v,) for v in values], "value double").repartition(6)
    probs = [0.1, 1 / 3, 0.5, 0.9]
    got = {round(r.p, 9): r.value for r in exact_quantiles(df, "value", probs).collect()}
    for p in probs:
        assert close(got[round(p, 9)], float(np.percentile(values, p * 100)))


def test_values_from_text_file(spark, small_dir):
    import os
    import tempfile

    lines = read_table(spark, small_dir, "calorie_lines").orderBy("line_no").collect()
    folder = tempfile.mkdtemp(prefix="quarry-calories-")
    with open(os.path.join(folder, "calories.txt"), "w") as fh:
        fh.write("\n".join(r.line for r in lines) + "\n")
    from_text = {(r.line_no, r.pos): r.value for r in calories.values_from_text(spark, folder).collect()}
    from_table = {(r.line_no, r.pos): r.value
                  for r in calories.calorie_values(read_table(spark, small_dir, "calorie_lines")).collect()}
    assert from_text == from_table


def test_declared_schema_matches_inference(spark, small_dir):
    from quarry.sources.files import csv_inferred, csv_typed, csv_write

    table = read_table(spark, small_dir, "salaries")
    path = new_output_dir(spark, "test-salary-csv")
    csv_write(table, path)
    typed = csv_typed(spark, path, salaries.SALARY_SCHEMA)
    assert typed.schema == table.schema or [f.dataType for f in typed.schema] == [f.dataType for f in table.schema]
    assert typed.exceptAll(table).count() == 0 and table.exceptAll(typed).count() == 0
    inferred = csv_inferred(spark, path)
    assert salaries.salary_stats(inferred).first() == salaries.salary_stats(typed).first()
