"""Distributed parsing of plain-text SQL dump files (``COPY ... FROM stdin`` blocks).

Input is a DataFrame of dump lines ``(dump_file, line_no, line)``.  A block is a
``COPY [schema.]table (col, ...) FROM stdin;`` line, the data lines after it,
and the next line that is exactly ``\\.`` in the same file.

Plan shape, chosen so that no single file or block lands in one task:

1. Markers: only header and terminator lines are kept (a narrow filtered scan);
   a window over this tiny set pairs every header with its terminator.
2. Blocks are cut into fixed-size bins of line numbers, so a block spanning
   millions of lines becomes many small bin rows.
3. Every line joins its bin on ``(dump_file, bin)`` with a range residual.  The
   bin table is a few rows per block; it is broadcast when its counted size is
   under a bound and shuffled evenly (bins are equal-sized) otherwise.

Fields split on tabs; ``\\N`` is NULL; ``\\\\``, ``\\t``, ``\\n`` and ``\\r`` are unescaped in
one left-to-right pass.  Rows whose field count differs from the column list
are rejected, with the expected and found counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators.sizing import broadcast_if_small

HEADER_PATTERN = r"^COPY\s+(?:\w+\.)?(\w+)\s*\(([^)]*)\)\s+FROM\s+stdin;\s*$"
TERMINATOR = "\\."
LINES_PER_BIN = 1 << 16
# About 100 bytes per bin row: at most ~50 MB is broadcast, else the join shuffles.
MAX_BROADCAST_BINS = 500_000


def block_markers(lines: DataFrame) -> DataFrame:
    """One row per block: dump_file, table_name, columns, start_no, end_no, layout_id.

    ``end_no`` is the terminator's line number; a block without one runs to the
    next header or the end of the file (the file's last line number + 1).
    ``layout_id`` identifies the block's table and column list, so data rows
    carry a number instead of repeating the column names.
    """
    is_header = F.col("line").rlike(HEADER_PATTERN)
    markers = (
        lines.where(F.col("line").startswith("COPY") | (F.col("line") == F.lit(TERMINATOR)))
        .select(
            "dump_file", "line_no",
            is_header.alias("is_header"),
            (F.col("line") == F.lit(TERMINATOR)).alias("is_end"),
            F.regexp_extract("line", HEADER_PATTERN, 1).alias("table_name"),
            F.regexp_extract("line", HEADER_PATTERN, 2).alias("column_list"),
        )
        .where(F.col("is_header") | F.col("is_end"))
    )
    following = (Window.partitionBy("dump_file").orderBy("line_no")
                 .rowsBetween(1, Window.unboundedFollowing))
    next_end = F.min(F.when(F.col("is_end"), F.col("line_no"))).over(following)
    next_header = F.min(F.when(F.col("is_header"), F.col("line_no"))).over(following)
    file_ends = lines.groupBy("dump_file").agg((F.max("line_no") + 1).alias("file_end"))
    blocks = (
        markers.withColumn("next_end", next_end)
        .withColumn("next_header", next_header)
        .where("is_header")
        .join(file_ends, "dump_file")
        .select(
            "dump_file", "table_name",
            F.transform(F.split(F.col("column_list"), ","), lambda c: F.trim(c)).alias("columns"),
            F.col("line_no").alias("start_no"),
            F.least(F.coalesce("next_end", "file_end"),
                    F.coalesce("next_header", "file_end")).alias("end_no"),
            F.col("next_end").isNotNull().alias("terminated"),
        )
        .withColumn("layout_id", F.xxhash64(F.concat_ws(",", "table_name", "columns")))
    )
    return blocks


def _bins(blocks: DataFrame) -> DataFrame:
    """One small row per (block, line bin): only the scalars the line join needs."""
    return blocks.select(
        "dump_file", "table_name", "layout_id", "start_no", "end_no",
        F.size("columns").alias("expected"),
        F.explode(F.sequence(F.floor(F.col("start_no") / LINES_PER_BIN),
                             F.floor(F.col("end_no") / LINES_PER_BIN))).alias("bin"),
    )


def unescape_field(field: Column) -> Column:
    """COPY text-format field: ``\\N`` is NULL, backslash escapes are undone."""
    placeholder = "\u0000"
    undone = F.regexp_replace(field, r"\\\\", placeholder)
    undone = F.regexp_replace(undone, r"\\t", "\t")
    undone = F.regexp_replace(undone, r"\\n", "\n")
    undone = F.regexp_replace(undone, r"\\r", "\r")
    undone = F.regexp_replace(undone, placeholder, "\\\\")
    return F.when(field == F.lit("\\N"), F.lit(None).cast("string")).otherwise(undone)


def block_rows(spark: SparkSession, lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every data line inside a block, split into fields.

    Columns: dump_file, line_no, table_name, layout_id, fields (raw, escaped),
    expected, found.
    """
    bins = _bins(blocks)
    bins = broadcast_if_small(bins, MAX_BROADCAST_BINS)
    tagged = lines.withColumn("bin", F.floor(F.col("line_no") / LINES_PER_BIN))
    joined = tagged.join(
        bins,
        (tagged["dump_file"] == bins["dump_file"]) & (tagged["bin"] == bins["bin"])
        & (tagged["line_no"] > bins["start_no"]) & (tagged["line_no"] < bins["end_no"]),
    )
    fields = F.split(tagged["line"], "\t", -1)
    return joined.select(
        tagged["dump_file"], tagged["line_no"], bins["table_name"], bins["layout_id"],
        fields.alias("fields"),
        bins["expected"],
        F.size(fields).alias("found"),
    )


def base_table_name(table_name: Column) -> Column:
    """Monthly payment partitions ``payment_pYYYY_MM`` belong to table ``payment``."""
    return F.regexp_replace(table_name, r"^(\w+)_p\d{4}_\d{2}$", "$1")


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Rows of the wrong width: dump_file, line_no, table_name, expected, found."""
    return rows.where(F.col("expected") != F.col("found")).select(
        "dump_file", "line_no", "table_name",
        F.col("expected").cast("int").alias("expected"),
        F.col("found").cast("int").alias("found"),
    )


def file_status(lines: DataFrame, blocks: DataFrame, rows: DataFrame) -> DataFrame:
    """Per dump file: line count, COPY headers, data rows inside blocks, usable flag."""
    per_file = lines.groupBy("dump_file").agg(F.count(F.lit(1)).alias("lines"))
    headers = (lines.where(F.col("line").startswith("COPY") & F.col("line").rlike(HEADER_PATTERN))
               .groupBy("dump_file").agg(F.count(F.lit(1)).alias("blocks")))
    data = rows.groupBy("dump_file").agg(F.count(F.lit(1)).alias("data_rows"))
    return (
        per_file.join(headers, "dump_file", "left").join(data, "dump_file", "left")
        .select(
            "dump_file", "lines",
            F.coalesce("blocks", F.lit(0)).cast("bigint").alias("blocks"),
            F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
        )
        .withColumn("usable", F.col("data_rows") > 0)
    )
