"""Constraint audits: rows breaking key, reference, not-null and domain rules.

Each audit returns ``(table_name, rule, row_key)`` rows so the results of many
rules union into one violation table.  Duplicate keys are found with a
partially aggregated count and a semi join; references with an anti join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _out(df: DataFrame, table: str, rule: Column | str) -> DataFrame:
    rule_col = F.lit(rule) if isinstance(rule, str) else rule
    return df.select(F.lit(table).alias("table_name"), rule_col.alias("rule"),
                     F.col(df.columns[0]).cast("string").alias("row_key"))


def not_null_violations(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    parts = [_out(df.where(F.col(c).isNull()), table, f"notnull:{c}") for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """One row per copy of every non-null key value that occurs more than once."""
    dups = (df.where(F.col(key).isNotNull()).groupBy(key).count()
            .where(F.col("count") > 1).select(key))
    return _out(df.join(dups, key, "left_semi").select(*df.columns), table, f"unique:{key}")


def reference_violations(child: DataFrame, table: str, column: str, parent: DataFrame,
                         parent_column: str) -> DataFrame:
    """Child rows whose non-null reference names no parent row; rule = the column."""
    keys = parent.select(F.col(parent_column).alias("__ref")).distinct()
    missing = (child.where(F.col(column).isNotNull())
               .join(keys, F.col(column) == F.col("__ref"), "left_anti"))
    return _out(missing.select(*child.columns), table, column)


def domain_violations(df: DataFrame, table: str, column: str, allowed: Column) -> DataFrame:
    """Non-null values outside the allowed domain; rule = 'domain:<column>'."""
    return _out(df.where(F.col(column).isNotNull() & ~allowed), table, f"domain:{column}")


def row_rule_violations(df: DataFrame, table: str, rules: Sequence[tuple[str, Column]],
                        unique_key: str | None = None) -> DataFrame:
    """One pass over ``df`` for all row rules, plus a duplicate-key flag when asked.

    Each row yields one output row per rule it breaks.  Duplicate keys come from
    a partially aggregated count joined back on the key.
    """
    checks = list(rules)
    source = df
    if unique_key is not None:
        dups = (df.where(F.col(unique_key).isNotNull()).groupBy(unique_key).count()
                .where(F.col("count") > 1).select(unique_key, F.lit(True).alias("__dup")))
        source = df.join(dups, unique_key, "left").select(*df.columns, "__dup")
        checks.append((f"unique:{unique_key}", F.coalesce(F.col("__dup"), F.lit(False))))
    broken = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks]),
                      lambda r: r.isNotNull())
    return source.select(F.lit(table).alias("table_name"), F.explode(broken).alias("rule"),
                         F.col(df.columns[0]).cast("string").alias("row_key"))
