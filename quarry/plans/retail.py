"""Retail star schema: products, geography versions, customer SCD, order fact, mart.

Order files (``source_file``) load one at a time in name order; the rules:

* products: an unseen product_id enters with the attributes of its least
  row_id in the first file that has it; later descriptions are ignored.
* geography: every file adds, per place (country, region, state, city), a
  version starting at the place's earliest order date in the file, unless the
  place already has a version starting then.  Versions are never closed.
* customers, per file and customer, in order: (1) an unseen customer opens a
  version from its earliest row; (2) type 1: a differing name overwrites the
  current version's name with the latest differing row's; (3) type 2: at the
  earliest row with a differing segment, the current version closes the day
  before and a new one opens, or, when that date is not after the current
  version's start, the current version takes the new segment in place.
* fact: a line (order_id, row_id) loads once, from its first file.

Scale: the customer rules depend on the order of files, but only through a
handful of facts per (customer, file, name, segment): the earliest and latest
row positions.  Those come from a partially aggregated ``groupBy`` (so a
customer holding a tenth of all rows costs one small row per combination), and
the per-customer fold over files then runs on those few summary rows with
Spark's ``aggregate`` higher-order function, inside the JVM.  Facts bind to customer versions by an equi-join on
customer_id with a date-range residual; adaptive execution splits a hot
customer's partition.
"""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.dates import parse_us_date
from quarry.operators.columns import copies_that_differ
from quarry.operators.relational import first_per_key
from quarry.session import new_output_dir, run_concurrently
from quarry.sources.files import CSV_WRITE, csv_typed, read_documents, replace_documents
from quarry.sources.tables import read_table, table_version

PLACE = ["country", "region", "state", "city"]
VERSION_SCHEMA = ("customer_id string, customer_name string, segment string, valid_from date, "
                  "valid_to date, is_current boolean")
FACT_COLUMNS = ["order_id", "row_id", "order_date", "ship_date", "ship_mode", "customer_id", "product_id",
                *PLACE, "sales", "quantity", "discount", "profit", "source_file"]


ORDER_FILE_SCHEMA = ("row_id BIGINT, order_id STRING, order_date STRING, ship_date STRING, ship_mode STRING, "
                     "customer_id STRING, customer_name STRING, segment STRING, country STRING, city STRING, "
                     "state STRING, postal_code STRING, region STRING, product_id STRING, category STRING, "
                     "sub_category STRING, product_name STRING, sales DECIMAL(18,4), quantity INT, "
                     "discount DECIMAL(18,4), profit DECIMAL(18,4)")


def write_order_files(stage: DataFrame, path: str) -> None:
    """Stage rows as quoted order CSV files at a new ``path``: a folder ``source_file=<name>`` for each file."""
    columns = [c.split()[0] for c in ORDER_FILE_SCHEMA.split(", ")]
    (stage.select(*columns, "source_file").write.mode("errorifexists").partitionBy("source_file")
     .options(**CSV_WRITE).csv(path))


def read_order_files(spark: SparkSession, path: str, encoding: str = "UTF-8", multi_line: bool = True) -> DataFrame:
    """Quoted order CSV files bound to the stage schema; a malformed row aborts the read.

    Each row is tagged with the name of the file it came from (``source_file``).
    Without ``multi_line``, for files whose cells hold no line ends, a large file is split over tasks.
    """
    options = {"mode": "FAILFAST", "encoding": encoding, "multi_line": multi_line}
    rows = csv_typed(spark, path, ORDER_FILE_SCHEMA, **options)
    if "source_file" in rows.columns:  # folders name the files; their names are text whatever they look like
        return csv_typed(spark, path, ORDER_FILE_SCHEMA + ", source_file STRING", **options)
    return rows.withColumn("source_file", F.col("_metadata.file_name"))


def typed_stage(stage: DataFrame) -> DataFrame:
    """Stage rows with parsed order and ship dates."""
    return stage.withColumn("order_date_text", F.col("order_date")).withColumn(
        "ship_date_text", F.col("ship_date")).withColumn(
        "order_date", parse_us_date(F.col("order_date"))).withColumn(
        "ship_date", parse_us_date(F.col("ship_date")))


# Customers ------------------------------------------------------------------

def customer_summaries(rows: DataFrame) -> DataFrame:
    """Per (customer, file, name, segment): earliest and latest row positions."""
    pos = F.struct(F.col("order_date").alias("d"), F.col("row_id").alias("r"))
    return (rows.where(F.col("order_date").isNotNull())
            .groupBy("customer_id", "source_file", "customer_name", "segment")
            .agg(F.min(pos).alias("first"), F.max(pos).alias("last"))
            .select("customer_id", "source_file", "customer_name", "segment",
                    F.col("first.d").alias("first_date"), F.col("first.r").alias("first_row"),
                    F.col("last.d").alias("last_date"), F.col("last.r").alias("last_row")))


CLOSED_TYPE = "array<struct<name:string,segment:string,valid_from:date,valid_to:date>>"
STATE_TYPE = f"struct<seen:boolean,name:string,segment:string,valid_from:date,closed:{CLOSED_TYPE}>"


def _state(seen, name, segment, valid_from, closed) -> Column:
    return F.named_struct(F.lit("seen"), seen, F.lit("name"), name, F.lit("segment"), segment,
                          F.lit("valid_from"), valid_from, F.lit("closed"), closed).cast(STATE_TYPE)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element transform)."""
    return F.get(F.transform(F.array(value), body), 0)


def _apply_file(state: Column, file: Column) -> Column:
    """One file's rules for one customer: new member, type 1, then type 2."""
    combos = file["combos"]
    earliest = F.array_min(combos)
    opened = F.when(state["seen"], state).otherwise(_state(
        F.lit(True), earliest["customer_name"], earliest["segment"], earliest["first_date"],
        state["closed"]))

    def type1(s0: Column) -> Column:
        renamed = F.array_max(F.transform(
            F.filter(combos, lambda c: c["customer_name"] != s0["name"]),
            lambda c: F.named_struct(F.lit("d"), c["last_date"], F.lit("r"), c["last_row"],
                                     F.lit("name"), c["customer_name"])))
        s1 = _state(s0["seen"], F.coalesce(renamed["name"], s0["name"]), s0["segment"],
                    s0["valid_from"], s0["closed"])
        return _let(s1, type2)

    def type2(s1: Column) -> Column:
        d = F.array_min(F.filter(combos, lambda c: c["segment"] != s1["segment"]))
        closed = F.array_append(s1["closed"], F.named_struct(
            F.lit("name"), s1["name"], F.lit("segment"), s1["segment"],
            F.lit("valid_from"), s1["valid_from"], F.lit("valid_to"), F.date_sub(d["first_date"], 1)))
        reopened = _state(F.lit(True), d["customer_name"], d["segment"], d["first_date"], closed)
        in_place = _state(F.lit(True), s1["name"], d["segment"], s1["valid_from"], s1["closed"])
        return (F.when(d.isNull(), s1).when(d["first_date"] > s1["valid_from"], reopened)
                .otherwise(in_place))

    return _let(opened, type1)


def apply_customer_files(versions: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Customer versions after applying the files in ``rows`` (in file order) to ``versions``.

    Per customer the files' summaries (ordered by file name) are folded with
    Spark's ``aggregate``, starting from the customer's current version.
    """
    spark = rows.sparkSession
    if versions is None:
        versions = spark.createDataFrame([], VERSION_SCHEMA)
    combo = F.struct("first_date", "first_row", "customer_name", "segment", "last_date", "last_row")
    per_file = (customer_summaries(rows).groupBy("customer_id", "source_file")
                .agg(F.collect_list(combo).alias("combos")))
    per_customer = (per_file.groupBy("customer_id")
                    .agg(F.array_sort(F.collect_list(F.struct("source_file", "combos"))).alias("files")))
    current = versions.where("is_current").select(
        "customer_id", F.col("customer_name").alias("cur_name"), F.col("segment").alias("cur_segment"),
        F.col("valid_from").alias("cur_from"))
    start = _state(F.col("cur_from").isNotNull(), F.col("cur_name"), F.col("cur_segment"),
                   F.col("cur_from"), F.array().cast(CLOSED_TYPE))
    final = (per_customer.join(current, "customer_id", "left")
             .select("customer_id", F.aggregate("files", start, _apply_file).alias("s")))
    # Closed versions and the current one come out of one array, so the fold
    # runs once per customer.
    def version(name, segment, start, end, current) -> Column:
        return F.named_struct(F.lit("customer_name"), name, F.lit("segment"), segment,
                              F.lit("valid_from"), start, F.lit("valid_to"), end,
                              F.lit("is_current"), current)

    versions_out = F.array_append(
        F.transform("s.closed", lambda c: version(c["name"], c["segment"], c["valid_from"], c["valid_to"],
                                                  F.lit(False))),
        version(F.col("s.name"), F.col("s.segment"), F.col("s.valid_from"), F.lit(None).cast("date"),
                F.lit(True)))
    folded = final.select("customer_id", F.inline(versions_out))
    touched = per_customer.select("customer_id")
    untouched_current = versions.where("is_current").join(touched, "customer_id", "left_anti")
    return versions.where(~F.col("is_current")).unionByName(untouched_current).unionByName(folded)


# Products and geography -----------------------------------------------------

def apply_product_files(products: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Products after the files in ``rows``: unseen ids enter from their first file's least row_id."""
    first = first_per_key(rows.select("product_id", "category", "sub_category", "product_name",
                                      "source_file", "row_id"),
                          ["product_id"], [F.col("source_file"), F.col("row_id")])
    new = first.select("product_id", "category", "sub_category", "product_name")
    if products is None:
        return new
    return products.unionByName(new.join(products.select("product_id"), "product_id", "left_anti"))


def apply_geography_files(geography: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Geography versions after the files in ``rows``: one per place and new earliest date per file."""
    per_file = (rows.where(F.col("order_date").isNotNull())
                .groupBy(*PLACE, "source_file")
                .agg(F.min("order_date").alias("first_date"),
                     F.min_by("postal_code", F.struct(F.col("postal_code").isNull(), "order_date",
                                                      "row_id")).alias("postal_code")))
    versions = first_per_key(
        per_file.select(*PLACE, F.col("first_date").alias("valid_from"), "postal_code", "source_file"),
        [*PLACE, "valid_from"], [F.col("source_file")]).select(*PLACE, "valid_from", "postal_code")
    if geography is None:
        return versions
    return geography.unionByName(versions.join(geography.select(*PLACE, "valid_from"),
                                               [*PLACE, "valid_from"], "left_anti"))


# Fact and mart --------------------------------------------------------------

LINE_KEY = ["order_id", "row_id"]


def new_fact_lines(fact: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Lines not loaded yet, each from its first file (ties inside a file: least values).

    Each line is shuffled once, by its key.  Of the loaded fact only the keys
    are shuffled, so no list of keys gathers in one place.
    """
    others = [c for c in FACT_COLUMNS if c not in LINE_KEY and c != "source_file"]
    least = F.min(F.struct("source_file", *others)).alias("line")
    first = rows.groupBy(*LINE_KEY).agg(least).select(*LINE_KEY, "line.*").select(*FACT_COLUMNS)
    return first if fact is None else first.join(fact.select(*LINE_KEY), LINE_KEY, "left_anti")


def fact_view(fact: DataFrame, customers: DataFrame, geography: DataFrame,
              bind: str = "order_date", inclusive_end: bool = True) -> DataFrame:
    """Fact lines with their customer version and the place's first version.

    ``bind="order_date"`` picks the version whose validity contains the order
    date (the end date counts when ``inclusive_end``); ``bind="current"`` binds
    every line to the customer's current version whatever its date.
    """
    versions = customers.select("customer_id", "customer_name", "segment",
                                F.col("valid_from").alias("customer_valid_from"),
                                F.col("valid_to").alias("customer_version_to"), F.col("is_current").alias("__current"))
    if bind == "current":
        cond = (fact["customer_id"] == versions["customer_id"]) & versions["__current"]
    elif bind == "order_date":
        end = versions["customer_version_to"]
        before_end = (fact["order_date"] <= end) if inclusive_end else (fact["order_date"] < end)
        cond = ((fact["customer_id"] == versions["customer_id"])
                & (fact["order_date"] >= versions["customer_valid_from"])
                & (end.isNull() | before_end))
    else:
        raise ValueError(f"unknown binding: {bind}")
    bound = fact.join(versions, cond, "left").drop(versions["customer_id"]).drop("__current")
    first_geo = geography.groupBy(*PLACE).agg(F.min("valid_from").alias("geo_valid_from"),
                                              F.min_by("postal_code", "valid_from").alias("postal_code"))
    return bound.join(first_geo, PLACE, "left")


def orders_fact(view: DataFrame) -> DataFrame:
    """The order-line fact with its customer and place version dates."""
    return view.select("order_id", "row_id", "order_date", "ship_date", "ship_mode", "customer_id",
                       "customer_valid_from", "product_id", "geo_valid_from", "sales", "quantity",
                       "discount", "profit")


def sales_mart(view: DataFrame, products: DataFrame) -> DataFrame:
    """Flat mart: the lines of ``fact_view`` that have a customer version, with their product."""
    return (view.where(F.col("customer_valid_from").isNotNull()).join(products, "product_id", "left")
            .select("order_id", "row_id", "order_date", "ship_date", "ship_mode", "sales", "quantity",
                    "discount", "profit", "customer_id", "customer_name", "segment", "product_id",
                    "category", "sub_category", "product_name", *PLACE, "postal_code",
                    F.col("customer_valid_from").alias("customer_version_from"), "customer_version_to"))


def facts_without_version(view: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines dated before their customer's first version, with that version's start."""
    first = customers.groupBy("customer_id").agg(F.min("valid_from").alias("first_valid_from"))
    return (view.where(F.col("customer_valid_from").isNull()).join(first, "customer_id", "left")
            .select("order_id", "row_id", "customer_id", "order_date", "first_valid_from"))


# Audit ---------------------------------------------------------------------

def stage_violations(stage: DataFrame) -> DataFrame:
    """Stage rows breaking the rules the load depends on; one row per (file, row, rule)."""
    rows = typed_stage(stage)
    value_cols = [c for c in stage.columns if c not in ("row_id", "source_file")]
    checks = [
        ("date_format", F.col("order_date").isNull() | F.col("ship_date").isNull()),
        ("ship_before_order", F.col("ship_date") < F.col("order_date")),
        ("notnull:postal_code", F.col("postal_code").isNull()),
        ("notnull:profit", F.col("profit").isNull()),
    ]
    simple = rows.select("source_file", "row_id", F.explode(F.filter(
        F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks]), lambda r: r.isNotNull()))
        .alias("rule"))
    # "More than one distinct value" is min != max: one partially aggregated pass.
    row_values = F.struct(*[F.col(c) for c in value_cols])
    conflicts = (stage.groupBy("source_file", "order_id", "row_id")
                 .agg(F.min(row_values).alias("lo"), F.max(row_values).alias("hi"))
                 .where(F.col("lo") != F.col("hi"))
                 .select("source_file", "row_id", F.lit("conflicting_repeat").alias("rule")))
    names = (stage.where(F.col("product_name").isNotNull()).groupBy("product_id")
             .agg(F.min("product_name").alias("lo"), F.max("product_name").alias("hi"))
             .where(F.col("lo") != F.col("hi")).select("product_id"))
    name_conflicts = stage.join(names, "product_id", "left_semi").select(
        "source_file", "row_id", F.lit("product_name_conflict").alias("rule"))
    return simple.unionByName(conflicts).unionByName(name_conflicts).distinct()


# Warehouse -----------------------------------------------------------------

STATE = "kind STRING, name STRING"
LOG_SCHEMA = ("source_file STRING, rows_read BIGINT, new_customers BIGINT, new_segment_versions BIGINT, "
              "new_products BIGINT, new_place_versions BIGINT, new_lines BIGINT, mart_lines BIGINT")


class RetailWarehouse:
    """Dimension, fact and mart tables of one retail warehouse in the folder ``root``.

    Each load writes new folders and then, last, which folders make up each
    table and which files are loaded.  A later process continues from there; a
    load that stopped midway left nothing that counts.  A file that is loaded on
    its own also leaves a row in the table ``log``.
    """

    def __init__(self, spark: SparkSession, root: str, bind: str = "order_date",
                 inclusive_end: bool = True, new_products_in_later_files: bool = True):
        self.spark = spark
        self.root = root
        self.bind = bind
        self.inclusive_end = inclusive_end
        self.new_products_in_later_files = new_products_in_later_files
        self.paths: dict[str, list[str]] = {}
        self.loaded_files: set[str] = set()
        self._frames: dict[str, DataFrame] = {}
        for row in read_documents(spark, f"{root}/state", STATE, "parquet").orderBy("name").collect():
            if row["kind"] == "file":
                self.loaded_files.add(row["name"])
            else:
                self.paths.setdefault(row["kind"], []).append(row["name"])

    def table(self, name: str) -> DataFrame | None:
        paths = self.paths.get(name)
        if paths is None:
            return None
        # Folders are written once, so their listings can be reused.
        key = "|".join(paths)
        if key not in self._frames:
            self._frames[key] = self.spark.read.parquet(*paths)
        return self._frames[key]

    def load(self, stage_rows: DataFrame) -> None:
        """Apply the stage rows of files not loaded yet, in file order; rebuild the mart.

        Customers (new members, type 1, type 2), places, products and fact
        lines each depend only on the previous state and the new rows, so their
        writes run as concurrent jobs.  Only new fact lines are written; the
        mart is rebuilt from the results.  A file already applied is skipped, so
        replaying it changes nothing.
        """
        stage_rows = stage_rows.where(~F.col("source_file").isin(sorted(self.loaded_files)))
        fresh = {row[0] for row in stage_rows.select("source_file").distinct().collect()}
        if not fresh:
            return
        rows, before = typed_stage(stage_rows), self._sizes()
        folder = f"{self.root}/load-{len(self.loaded_files | fresh):06d}-{uuid.uuid4().hex[:8]}"
        updates = {
            "customers": apply_customer_files(self.table("customers"), rows),
            "geography": apply_geography_files(self.table("geography"), rows),
            "products": (apply_product_files(self.table("products"), rows)
                         if self.new_products_in_later_files or self.table("products") is None
                         else self.table("products")),
            "fact": new_fact_lines(self.table("fact"), rows),
        }
        run_concurrently({name: (lambda df=df, name=name: df.write.parquet(f"{folder}/{name}"))
                          for name, df in updates.items()})
        facts = self.paths.get("fact", [])
        self.paths |= {name: [f"{folder}/{name}"] for name in updates}
        self.paths["fact"] = [*facts, f"{folder}/fact"]
        sales_mart(self.view(), self.table("products")).write.parquet(f"{folder}/mart")
        self.paths["mart"] = [f"{folder}/mart"]
        if len(fresh) == 1:
            self._log(fresh.copy().pop(), rows, before).write.parquet(f"{folder}/log")
            self.paths["log"] = [*self.paths.get("log", []), f"{folder}/log"]
        self.loaded_files |= fresh
        state = [("file", name) for name in self.loaded_files]
        state += [(name, path) for name, paths in self.paths.items() for path in paths]
        replace_documents(self.spark.createDataFrame(state, STATE).coalesce(1), f"{self.root}/state", "parquet")

    def _sizes(self) -> Counter:
        """Rows of every table, and the number of customers (each has one current version)."""
        tables = {name: self.table(name) for name in ("customers", "geography", "products", "fact", "mart") if name in self.paths}
        if "customers" in tables:
            tables["current"] = tables["customers"].where("is_current")
        return Counter(run_concurrently({name: table.count for name, table in tables.items()}))

    def _log(self, source_file: str, rows: DataFrame, before: Counter) -> DataFrame:
        """What the load of one file changed, from the table sizes before it and now."""
        after = self._sizes()
        added = {name: after[name] - before[name] for name in after}
        return self.spark.createDataFrame([(
            source_file, rows.count(), added["current"], added["customers"] - added["current"], added["products"],
            added["geography"], added["fact"], after["mart"])], LOG_SCHEMA).coalesce(1)

    def view(self) -> DataFrame:
        return fact_view(self.table("fact"), self.table("customers"), self.table("geography"),
                         self.bind, self.inclusive_end)


def initial_and_incremental(spark: SparkSession, stage: DataFrame, root: str) -> tuple[RetailWarehouse, DataFrame]:
    """Initial load from the earliest file, then every later file; returns (warehouse, initial mart)."""
    wh = RetailWarehouse(spark, root)
    first_file = stage.agg(F.min("source_file")).first()[0]
    wh.load(stage.where(F.col("source_file") == first_file))
    initial_mart = wh.table("mart")
    wh.load(stage)
    return wh, initial_mart


_WAREHOUSES: dict[tuple[str, str, str], tuple[RetailWarehouse, DataFrame]] = {}


def loaded_warehouse(spark: SparkSession, folder: str) -> tuple[RetailWarehouse, DataFrame]:
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), table_version(spark, folder, "retail_stage"))
    if key not in _WAREHOUSES:
        _WAREHOUSES[key] = initial_and_incremental(spark, read_table(spark, folder, "retail_stage"),
                                                   new_output_dir(spark, "retail"))
    return _WAREHOUSES[key]


def update_warehouse(spark: SparkSession, root: str, files: str) -> DataFrame:
    """Load every order file under ``files`` that the warehouse in ``root`` lacks, one at a time; returns its log.

    Every file finds the warehouse as a new process would, from what is stored.
    """
    orders = read_order_files(spark, files)
    names = sorted(row[0] for row in orders.select("source_file").distinct().collect())
    for name in names:
        RetailWarehouse(spark, root).load(orders.where(F.col("source_file") == name))
    return RetailWarehouse(spark, root).table("log")


def run_retail_warehouse_update(spark: SparkSession, folder: str) -> DataFrame:
    files = new_output_dir(spark, "order-files")
    write_order_files(read_table(spark, folder, "retail_stage"), files)
    return update_warehouse(spark, new_output_dir(spark, "retail-updated"), files)


MART_SUMMARY = ["order_id", "row_id", "customer_id", "segment", "product_id", "sales", "customer_version_from"]


def run_retail_customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    return loaded_warehouse(spark, folder)[0].table("customers")


def run_retail_products_dim(spark: SparkSession, folder: str) -> DataFrame:
    return loaded_warehouse(spark, folder)[0].table("products")


def run_retail_geography_versions(spark: SparkSession, folder: str) -> DataFrame:
    return loaded_warehouse(spark, folder)[0].table("geography")


def run_retail_orders_fact(spark: SparkSession, folder: str) -> DataFrame:
    return orders_fact(loaded_warehouse(spark, folder)[0].view())


def run_retail_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    return loaded_warehouse(spark, folder)[0].table("mart")


def run_retail_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """First load, from the CSV of the earliest order file."""
    stage = read_table(spark, folder, "retail_stage")
    files = new_output_dir(spark, "order-files")
    write_order_files(stage.where(F.col("source_file") == stage.agg(F.min("source_file")).scalar()), files)
    warehouse = RetailWarehouse(spark, new_output_dir(spark, "retail-first-file"))
    warehouse.load(read_order_files(spark, files))
    return warehouse.table("mart").select(*MART_SUMMARY)


def run_retail_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    return loaded_warehouse(spark, folder)[0].table("mart").select(*MART_SUMMARY)


def run_retail_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return stage_violations(read_table(spark, folder, "retail_stage"))


def run_retail_facts_without_version(spark: SparkSession, folder: str) -> DataFrame:
    wh = loaded_warehouse(spark, folder)[0]
    return facts_without_version(wh.view(), wh.table("customers"))


def segment_sales(mart: DataFrame) -> DataFrame:
    """Sales, profit and lines per order year and the segment of the customer version."""
    return (mart.groupBy(F.year("order_date").alias("order_year"), "segment")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"),
                 F.sum("profit").alias("profit")))


def run_retail_segment_sales(spark: SparkSession, folder: str) -> DataFrame:
    return segment_sales(loaded_warehouse(spark, folder)[0].table("mart"))


def sales_dashboard(mart: DataFrame) -> DataFrame:
    """Orders, lines, sales, profit, margin and yearly change by year, region and category, with subtotals per year.

    All levels come from one aggregation.  The year before is found among its
    few result rows, within the same region, category and level.
    """
    level, year = F.grouping_id(), F.year("order_date").alias("order_year")
    lines = mart.select(year, "region", "category", "order_id", "sales", "profit")
    totals = lines.groupingSets(
        [["order_year", "region", "category"], ["order_year", "region"], ["order_year", "category"], ["order_year"]],
        "order_year", "region", "category").agg(
        level.alias("level"), F.countDistinct("order_id").alias("orders"), F.count("*").alias("order_lines"),
        F.sum("sales").cast("decimal(28,4)").alias("sales"),
        F.sum(F.coalesce("profit", F.lit(0))).cast("decimal(28,4)").alias("profit"))
    before = F.sum("sales").over(Window.partitionBy("level", "region", "category").orderBy("order_year").rangeBetween(-1, -1))
    sales, previous = F.col("sales").cast("double"), F.col("previous").cast("double")
    return totals.withColumn("previous", before).select(
        "order_year", "region", "category", "orders", "order_lines", "sales", "profit",
        F.when(sales != 0, F.col("profit").cast("double") / sales).alias("margin"),
        F.when(previous != 0, (F.col("sales") - F.col("previous")).cast("double") / previous).alias("sales_change"))


def run_retail_sales_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return sales_dashboard(loaded_warehouse(spark, folder)[0].table("mart"))


RECONCILED = ["order_id", "row_id", "order_date", "ship_date", "ship_mode", "customer_id", "product_id", "sales",
              "quantity", "discount", "profit"]


def stage_reconciliation(stage: DataFrame, fact: DataFrame) -> DataFrame:
    """Order lines that stage and fact hold a different number of times, with both numbers."""
    differing = copies_that_differ(typed_stage(stage).select(*RECONCILED), fact.select(*RECONCILED))
    return differing.withColumnsRenamed({"copies_a": "stage_copies", "copies_b": "fact_copies"})


def run_retail_stage_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return stage_reconciliation(read_table(spark, folder, "retail_stage"), loaded_warehouse(spark, folder)[0].table("fact"))


def customer_lifetime(customers: DataFrame, view: DataFrame, latest: DataFrame) -> DataFrame:
    """Per customer version its days, active days, order lines and sales.

    A current version lasts until the one date in ``latest``.
    """
    sold = (view.groupBy("customer_id", F.col("customer_valid_from").alias("valid_from"))
            .agg(F.countDistinct("order_date").alias("active_days"), F.count("*").alias("order_lines"),
                 F.sum("sales").alias("sales")))
    zero = F.lit(0)
    end = F.coalesce("valid_to", latest.scalar())
    return (customers.select("customer_id", "valid_from", "valid_to", "segment")
            .join(sold, ["customer_id", "valid_from"], "left")
            .select("customer_id", "valid_from", "valid_to", "segment",
                    (F.datediff(end, "valid_from") + 1).alias("days_lasted"),
                    F.coalesce("active_days", zero).alias("active_days"),
                    F.coalesce("order_lines", zero).alias("order_lines"),
                    F.coalesce("sales", zero).cast("decimal(28,4)").alias("sales")))


def run_retail_customer_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    wh = loaded_warehouse(spark, folder)[0]
    latest = typed_stage(read_table(spark, folder, "retail_stage")).agg(F.max("order_date"))
    return customer_lifetime(wh.table("customers"), wh.view(), latest)
