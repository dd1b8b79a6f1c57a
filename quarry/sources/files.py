"""CSV, JSON and XML readers and writers with the options the jobs rely on.

CSV is written and read with leading and trailing white space preserved and
NULL distinct from the empty string, so a round trip leaves every value as
it was.  JSON keeps NULL fields.  XML writes a ``results`` root with one
``item`` element per row.

Writers never delete: they refuse to write over an existing path.  A
document collection is "replaced" by writing a new numbered version beside
the old ones; readers take the newest, so they never see a half-written
collection.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.ordering import global_row_number

CSV_EXACT = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "lineSep": "\n",
}
CSV_WRITE = CSV_EXACT | {"nullValue": "", "emptyValue": '""'}


def csv_read_options() -> dict[str, str]:
    """Options that give back what ``csv_write`` wrote.

    A blank cell is NULL and a quoted empty one is empty text.  Spark needs a
    mark to tell them apart; a fresh one for every read stands in no file.
    """
    return CSV_EXACT | {"nullValue": f"null-{uuid.uuid4().hex}", "emptyValue": ""}


def csv_write(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headered CSV at a new ``path``; one file only when asked (small results)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_WRITE).csv(path)


def csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with every column read as text."""
    return spark.read.options(**csv_read_options()).option("multiLine", "true").csv(path)


def csv_typed(spark: SparkSession, path: str, schema: StructType | str,
              mode: str = "PERMISSIVE", encoding: str = "UTF-8", multi_line: bool = True) -> DataFrame:
    """Headered CSV bound by position to a declared schema (no inference pass).

    Without ``multi_line``, for files whose cells hold no line ends, a large file is split over tasks.
    """
    return (spark.read.options(**csv_read_options()).option("mode", mode).option("encoding", encoding)
            .option("multiLine", multi_line).schema(schema).csv(path))


def csv_encoded(spark: SparkSession, path: str, schema: StructType | str,
                encoding: str = "windows-1251") -> DataFrame:
    """Bulk load of quoted CSV in a legacy charset; a malformed row aborts the read.

    Spark accepts charsets outside its default list only with
    ``spark.sql.legacy.javaCharsets``; quoted fields may span lines.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    return csv_typed(spark, path, schema, mode="FAILFAST", encoding=encoding)


def input_status(spark: SparkSession, path: str, fmt: str = "csv") -> str:
    """``missing``, ``empty`` (no data rows, e.g. header only) or ``ready``."""
    try:
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.option("header", "true")
        df = reader.load(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return "missing"
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return "empty"
        raise
    return "empty" if df.isEmpty() else "ready"


VERSION_PREFIX = "version="


def collection_versions(spark: SparkSession, root: str) -> list[str]:
    """Version folders under a collection root, oldest first."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]
    return sorted(n for n in names if n.startswith(VERSION_PREFIX))


def next_version_path(spark: SparkSession, root: str) -> str:
    """Path of the version after the newest one under ``root``."""
    versions = collection_versions(spark, root)
    number = int(versions[-1][len(VERSION_PREFIX):]) + 1 if versions else 1
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{number:010d}"


def replace_documents(df: DataFrame, root: str, fmt: str = "json") -> str:
    """Make ``df``'s records the collection's content by writing its next version.

    Returns the new version's path; earlier versions stay untouched.
    """
    path = next_version_path(df.sparkSession, root)
    writer = df.write.mode("errorifexists")
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    writer.format(fmt).save(path)
    return path


def read_documents(spark: SparkSession, root: str, schema: StructType | str, fmt: str = "json") -> DataFrame:
    """The newest version of a document collection (empty when there is none)."""
    versions = collection_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(f"{root.rstrip('/')}/{versions[-1]}")


def csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headered CSV with type inference (costs an extra pass over the file)."""
    return spark.read.options(**csv_read_options()).options(
        sep=sep, inferSchema="true", multiLine="true").csv(path)


def json_write(df: DataFrame, path: str) -> None:
    """JSON Lines at a new ``path``: UTF-8, NULL fields kept, dates as ISO text."""
    (df.write.mode("errorifexists").option("ignoreNullFields", "false")
     .option("dateFormat", "yyyy-MM-dd").json(path))


def json_array_write(df: DataFrame, path: str, file_rows: int = 100_000) -> None:
    """JSON at a new ``path``: every file is one array of at most ``file_rows`` objects, NULL fields kept."""
    number = F.monotonically_increasing_id()
    arrays = (df.select(F.struct(*df.columns).alias("row"), F.floor(number / file_rows).alias("file"))
              .groupBy("file").agg(F.to_json(F.collect_list("row"), {"ignoreNullFields": "false"}).alias("value")))
    arrays.select("value").write.mode("errorifexists").option("maxRecordsPerFile", 1).text(path)


def json_records(spark: SparkSession, path: str, schema: StructType | str,
                 multi_line: bool = True) -> DataFrame:
    """JSON objects (a top-level array when ``multi_line``) bound to a schema."""
    return spark.read.schema(schema).option("multiLine", str(multi_line).lower()).json(path)


def xml_write(df: DataFrame, path: str) -> None:
    """XML at a new ``path``: ``<results>`` root, one ``<item>`` per row, a child per non-null column."""
    (df.write.mode("errorifexists").format("xml").option("rootTag", "results")
     .option("rowTag", "item").option("dateFormat", "yyyy-MM-dd").save(path))


def xml_records(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.format("xml").option("rowTag", "item").schema(schema).load(path)


def export_reports(reports: dict[str, DataFrame], fmt: str, prefix: str) -> dict[str, str]:
    """Write each named report as ``<prefix>/<name>.<fmt>``; only json and xml are known."""
    writers = {"json": json_write, "xml": xml_write}
    if fmt not in writers:
        raise ValueError(f"unknown export format: {fmt}")
    paths = {}
    for name, df in reports.items():
        path = f"{prefix.rstrip('/')}/{name}.{fmt}"
        writers[fmt](df, path)
        paths[name] = path
    return paths


def text_lines_write(lines: DataFrame, path: str, file_col: str, order_col: str) -> None:
    """Text of column ``line`` at a new ``path``, a folder per ``file_col`` whose parts follow ``order_col``."""
    (lines.repartitionByRange(file_col, order_col).sortWithinPartitions(file_col, order_col).select(file_col, "line")
     .write.mode("errorifexists").partitionBy(file_col).option("lineSep", "\n").text(path))


def text_lines(spark: SparkSession, path: str, file_col: str = "dump_file") -> DataFrame:
    """Lines of text files as ``(file, line_no, line)`` with 1-based line numbers per file.

    A file may also be a folder of parts, named ``<file_col>=<file>``.  Files are
    read in splits by many tasks.  Inside a split, lines keep their order and
    get consecutive partition-local ids; ordering by (file, part, split start,
    id) is therefore file order, and one distributed numbering minus each file's
    first number gives the line number.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    part = F.col("_metadata.file_name")
    raw = text.select(
        (F.col(file_col).cast("string") if file_col in text.columns else part).alias(file_col), part.alias("__part"),
        F.col("_metadata.file_block_start").alias("__start"),
        F.monotonically_increasing_id().alias("__id"), F.col("value").alias("line"))
    numbered = global_row_number(raw, [F.col(c) for c in (file_col, "__part", "__start", "__id")], "__n")
    firsts = numbered.groupBy(file_col).agg(F.min("__n").alias("__first"))
    return (numbered.join(firsts, file_col)
            .select(file_col, (F.col("__n") - F.col("__first") + 1).alias("line_no"), "line"))
