"""Load the rental database from plain-text dump lines into typed Parquet tables.

Steps (each a distributed Spark job, lineage cut by the written tables):

1. Block boundaries from header and terminator lines (``sources.dump``).
2. Every data line is split into fields and written once, partitioned by its
   table, with the expected and found field counts and its block's layout id.  Monthly payment blocks
   (``payment_pYYYY_MM``) belong to table ``payment``.
3. Each table's partition is read back; rows of the right width pick their
   fields by position (per column layout), are cast to the column types and
   written as that table's Parquet; rows of the wrong width are written to a
   quarantine table.

Results are memoized per session and input path, so the reports over the
rental tables share one load.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_output_dir, run_concurrently
from quarry.sources import dump
from quarry.sources.tables import read_table, table_version

# Column types of the rental schema that are not plain text.  Every column
# ending in ``_id`` is a 64-bit id.
TIMESTAMP_COLUMNS = {"last_update", "rental_date", "return_date", "payment_date"}
DATE_COLUMNS = {"create_date"}
INT_COLUMNS = {"release_year", "rental_duration", "length"}
DECIMAL_COLUMNS = {"amount": "decimal(5,2)", "rental_rate": "decimal(4,2)",
                   "replacement_cost": "decimal(5,2)"}
BOOLEAN_COLUMNS = {"activebool", "staff.active"}
INT_FLAG_COLUMNS = {"customer.active"}
TS_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]x"


def parse_pg_array(text: Column) -> Column:
    """PostgreSQL array literal ``{a,"b c"}`` to ``array<string>``."""
    inner = F.regexp_replace(text, r"^\{|\}$", "")
    items = F.regexp_extract_all(inner, F.lit(r'"((?:[^"\\]|\\.)*)"|([^,]+)'), 0)
    return F.when(text.isNull(), F.lit(None)).otherwise(
        F.transform(items, lambda x: F.regexp_replace(
            F.regexp_replace(x, r'^"|"$', ""), r'\\(.)', "$1")))


def typed_column(table: str, name: str, raw: Column) -> Column:
    """Cast one text field of ``table.name`` to its schema type."""
    qualified = f"{table}.{name}"
    if name in TIMESTAMP_COLUMNS:
        value = F.try_to_timestamp(raw, F.lit(TS_FORMAT))
    elif name in DATE_COLUMNS:
        value = F.try_to_date(raw, "yyyy-MM-dd")
    elif name.endswith("_id"):
        value = raw.try_cast("bigint")
    elif name in INT_COLUMNS or qualified in INT_FLAG_COLUMNS:
        value = raw.try_cast("int")
    elif name in DECIMAL_COLUMNS:
        value = raw.try_cast(DECIMAL_COLUMNS[name])
    elif name in BOOLEAN_COLUMNS or qualified in BOOLEAN_COLUMNS:
        value = F.when(raw == "t", F.lit(True)).when(raw == "f", F.lit(False))
    elif name == "special_features":
        value = parse_pg_array(raw)
    elif name == "picture":
        value = F.try_to_binary(F.regexp_replace(raw, r"^\\x", ""), F.lit("hex"))
    else:
        value = raw
    return value.alias(name)


@dataclass
class RentalLoad:
    """Paths of one load: typed tables, rejects, per-block summary inputs."""

    root: str
    tables: dict[str, str] = field(default_factory=dict)
    rows_path: str = ""
    blocks_path: str = ""
    rejects_path: str = ""


_LOADS: dict[tuple[str, str, str], RentalLoad] = {}


def load_dump(spark: SparkSession, lines: DataFrame, out_dir: str) -> RentalLoad:
    """Parse dump lines into typed tables under ``out_dir``; returns their paths."""
    load = RentalLoad(root=out_dir)
    lines = lines.select("dump_file", "line_no", "line")
    load.blocks_path = f"{out_dir}/_blocks"
    dump.block_markers(lines).write.mode("errorifexists").parquet(load.blocks_path)
    blocks = spark.read.parquet(load.blocks_path)

    rows = dump.block_rows(spark, lines, blocks).withColumn(
        "table", dump.base_table_name(F.col("table_name")))
    load.rows_path = f"{out_dir}/_rows"
    rows.write.partitionBy("table").parquet(load.rows_path)
    written = spark.read.parquet(load.rows_path)

    load.rejects_path = f"{out_dir}/_rejects"
    rejects = (written.where(F.col("expected") != F.col("found"))
               .select("dump_file", "line_no", "table_name", "table",
                       F.col("expected").cast("int").alias("expected"),
                       F.col("found").cast("int").alias("found")))

    # Column lists per table and layout: one entry per distinct (table, column
    # list), however many files and blocks there are, in first-seen order.
    layouts: dict[str, dict[int, list[str]]] = {}
    order: dict[str, list[str]] = {}
    distinct_layouts = (blocks.groupBy(dump.base_table_name(F.col("table_name")).alias("t"), "layout_id", "columns")
                        .agg(F.min(F.struct("dump_file", "start_no")).alias("first"))
                        .orderBy("first").collect())
    for row in distinct_layouts:
        layouts.setdefault(row["t"], {})[row["layout_id"]] = list(row["columns"])
        names = order.setdefault(row["t"], [])
        names.extend(n for n in row["columns"] if n not in names)

    writes = {"_rejects": lambda: rejects.write.parquet(load.rejects_path)}
    for table, by_layout in sorted(layouts.items()):
        valid = written.where((F.col("table") == table) & (F.col("expected") == F.col("found")))
        parts = []
        for layout_id, columns in by_layout.items():
            position = {name: i for i, name in enumerate(columns)}
            fields = [dump.unescape_field(F.get(F.col("fields"), position[name])) if name in position
                      else F.lit(None).cast("string") for name in order[table]]
            parts.append(valid.where(F.col("layout_id") == layout_id).select(
                *[typed_column(table, name, field) for name, field in zip(order[table], fields)]))
        typed = parts[0]
        for part in parts[1:]:
            typed = typed.unionByName(part)
        path = f"{out_dir}/{table}"
        writes[table] = (lambda df=typed, p=path: df.write.parquet(p))
        load.tables[table] = path
    run_concurrently(writes)
    return load


def load_dump_cached(spark: SparkSession, sf_dir: str) -> RentalLoad:
    """Load ``<sf_dir>/rental_dump.parquet`` once per session and reuse the result."""
    key = (spark.sparkContext.applicationId, sf_dir.rstrip("/"), table_version(spark, sf_dir, "rental_dump"))
    if key not in _LOADS:
        lines = read_table(spark, sf_dir, "rental_dump")
        _LOADS[key] = load_dump(spark, lines, new_output_dir(spark, "rental"))
    return _LOADS[key]


class RentalTables:
    """Typed rental tables of one load, read lazily from their Parquet files."""

    def __init__(self, spark: SparkSession, load: RentalLoad):
        self._spark = spark
        self._frames: dict[str, DataFrame] = {}
        self.load = load

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name == "load":
            raise AttributeError(name)
        path = self.load.tables.get(name)
        if path is None:
            raise KeyError(f"dump holds no block of table {name}")
        # Written tables never change, so one file listing per table is enough.
        if name not in self._frames:
            self._frames[name] = self._spark.read.parquet(path)
        return self._frames[name]


_TABLES: dict[tuple[str, str, str], RentalTables] = {}


def rental_tables(spark: SparkSession, sf_dir: str) -> RentalTables:
    key = (spark.sparkContext.applicationId, sf_dir.rstrip("/"), table_version(spark, sf_dir, "rental_dump"))
    if key not in _TABLES:
        _TABLES[key] = RentalTables(spark, load_dump_cached(spark, sf_dir))
    return _TABLES[key]


def load_summary(spark: SparkSession, load: RentalLoad) -> DataFrame:
    """Per table with a block: rows_loaded (right width) and rows_rejected."""
    blocks = spark.read.parquet(load.blocks_path).select(
        dump.base_table_name(F.col("table_name")).alias("table_name")).distinct()
    counts = (spark.read.parquet(load.rows_path)
              .groupBy(F.col("table").alias("table_name"))
              .agg(F.count_if(F.col("expected") == F.col("found")).alias("rows_loaded"),
                   F.count_if(F.col("expected") != F.col("found")).alias("rows_rejected")))
    return blocks.join(counts, "table_name", "left").select(
        "table_name",
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
    )


def dump_rejects(spark: SparkSession, load: RentalLoad) -> DataFrame:
    """Rejected data rows with the block name as written in the dump."""
    return spark.read.parquet(load.rejects_path).select(
        "dump_file", "line_no", "table_name", "expected", "found")


def input_status(spark: SparkSession, lines: DataFrame, load: RentalLoad) -> DataFrame:
    """Per dump file whether it can be processed (lines, blocks, data rows)."""
    blocks = spark.read.parquet(load.blocks_path)
    rows = spark.read.parquet(load.rows_path)
    return dump.file_status(lines, blocks, rows)
