"""Text expressions: cleaning, capitalization, term extraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters kept by review cleaning besides letters, digits and white space.
REVIEW_PUNCTUATION = ".,!?:;-\"'()"
# Letters kept: ASCII letters and digits plus the Russian alphabet.
REVIEW_LETTERS = "A-Za-z0-9А-Яа-яЁё"
# White space as Python's str.isspace() sees it: Unicode spaces plus the
# information separators U+001C..U+001F.
UNICODE_SPACE = r"\s\x{1c}-\x{1f}\x{85}\x{a0}"


def clean_text(col: Column, letters: str = REVIEW_LETTERS,
               punctuation: str = REVIEW_PUNCTUATION) -> Column:
    """Keep letters, digits, white space and punctuation; collapse spaces; trim.

    NULL stays NULL.  White space is Unicode-aware, so a no-break space separates
    words like an ordinary space.
    """
    escaped = "".join("\\" + ch if ch in "\\^-]" else ch for ch in punctuation)
    drop = f"(?U)[^{letters}{UNICODE_SPACE}{escaped}]"
    kept = F.regexp_replace(col, drop, "")
    spaced = F.regexp_replace(kept, f"(?U)[{UNICODE_SPACE}]+", " ")
    return F.regexp_replace(spaced, "^ | $", "")


def trim_space(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (Unicode-aware, like str.strip)."""
    return F.regexp_replace(col, f"(?U)^[{UNICODE_SPACE}]+|[{UNICODE_SPACE}]+$", "")


def capitalize_first(col: Column) -> Column:
    """First character upper case, all the rest lower case (one word, not initcap)."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 30)))


def term_positions(df: DataFrame, key: str, text: str, stop_words: list[str]) -> DataFrame:
    """Lower-cased letter/digit runs with their 1-based positions, stop words dropped.

    One row per key and term with the ascending array of positions.
    """
    terms = F.regexp_extract_all(F.col(text), F.lit(r"[\p{L}\p{N}]+"), 0)
    exploded = df.select(key, F.posexplode(terms).alias("pos", "term")).select(
        key, F.lower("term").alias("term"), (F.col("pos") + 1).cast("int").alias("pos"))
    stops = F.array(*[F.lit(w) for w in stop_words])
    return (exploded.where(~F.array_contains(stops, F.col("term")))
            .groupBy(key, "term")
            .agg(F.array_sort(F.collect_list("pos")).alias("positions")))
