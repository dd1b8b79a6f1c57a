"""Remove passages that repeat across documents, with Spark expressions only.

Lines that stand together elsewhere with 50 words or more are always found: from
every line, the shortest run of lines with so many words is looked up in the
whole corpus, forwards and backwards, so these runs cover such a passage from
its first line to its last.

Shorter passages are found as chunks.  A rolling hash over the hashes of the last
two lines says where a chunk ends, so most passages are cut alike wherever they
stand.  A line of 25 words or more is a chunk of its own.

Of equal pieces anywhere in the corpus the first stays.  Hashes only propose what
to cut: a line goes if its bytes equal those of the line it is said to repeat.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import new_output_dir
from quarry.sources.tables import materialize, read_table

#: One line in so many is marked as a possible start.  Of marked neighbours only the first starts a chunk,
#: so chunks have two lines at least, and four on average.
MARK_EVERY = 2
LONG_LINE_WORDS = 25
#: Repeated lines with so many words together are found whatever surrounds them.
PASSAGE_WORDS = 50


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it many times in ``body``."""
    return F.transform(F.array(value), body)[0]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _is_long(line: Column, words: int) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) >= words - 1


def line_chunks(text: Column, mark_every: int = MARK_EVERY, long_line_words: int = LONG_LINE_WORDS) -> Column:
    """Chunks of a text that may be removed: ``array<struct<first, lines, body>>``.

    These have two lines or more, or one long line; ``first`` counts from 0.
    """
    def cut(lines: Column, hashes: Column, long: Column) -> Column:
        def marked(k: Column) -> Column:
            rolled = F.xxhash64(F.get(hashes, k - 2), F.get(hashes, k - 1))
            return (k > 0) & (F.pmod(rolled, F.lit(mark_every)) == 0)

        def begins(k: Column) -> Column:
            return (k == 0) | F.get(long, k) | F.get(long, k - 1) | (marked(k) & ~marked(k - 1))

        def chunk(starts: Column) -> Callable[[Column, Column], Column]:
            def one(first: Column, place: Column) -> Column:
                count = F.coalesce(F.get(starts, place + 1), F.size(lines)) - first
                return F.struct(first.alias("first"), count.alias("lines"),
                                F.array_join(F.slice(lines, first + 1, count), "\n").alias("body"))
            return one

        starts = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), begins)
        return _let(starts, lambda s: F.filter(
            F.transform(s, chunk(s)), lambda c: (c["lines"] > 1) | F.get(long, c["first"])))

    return _let(_lines(text), lambda lines: _let(F.transform(lines, lambda x: F.xxhash64(x)), lambda hashes: _let(
        F.transform(lines, lambda x: _is_long(x, long_line_words)), lambda long: cut(lines, hashes, long))))


def _documents(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Texts with an id: ``id, version, text``.  The version, a hash, tells texts of one id apart."""
    return docs.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))


def chunk_pieces(texts: DataFrame, **chunking: int) -> DataFrame:
    """All chunks that are not blank: ``id, version, first, lines, hash, chars``."""
    return (texts.select("id", "version", F.explode(line_chunks(F.col("text"), **chunking)).alias("c"))
            .filter(F.col("c.body").rlike(r"\S"))
            .select("id", "version", "c.first", "c.lines", F.xxhash64("c.body").alias("hash"),
                    F.length("c.body").cast("long").alias("chars")))


def run_pieces(texts: DataFrame, words: int = PASSAGE_WORDS, long_line_words: int = LONG_LINE_WORDS) -> DataFrame:
    """The shortest runs of ``words`` words or more from and up to every line, in the columns of ``chunk_pieces``.

    Blank lines start and end no run.  Runs of long lines only are left out: each
    such line is a chunk.
    """
    line = F.col("line")
    lines = (texts.withColumn("row", F.monotonically_increasing_id())
             .select("id", "version", "row", F.posexplode(_lines(F.col("text"))).alias("place", "line"))
             .select("id", "version", "row", "place", F.xxhash64(line).alias("own"), F.length(line).alias("size"),
                     _is_long(line, long_line_words).alias("long"),
                     F.regexp_count(line, F.lit(r"\S+")).cast("long").alias("words"))
             .filter("words > 0"))
    row = Window.partitionBy("row")
    upwards = row.orderBy("place")
    lines = (lines.withColumn("until", F.sum("words").over(upwards.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("before", F.col("until") - F.col("words"))
             .withColumn("joined", F.xxhash64(F.col("place") - F.lag("place").over(upwards), "own")))

    def run(frame: Window) -> Column:
        first = F.first("place").over(frame)
        others = F.slice(F.collect_list("joined").over(frame), 2, words)
        return F.struct(
            first.alias("first"), (F.last("place").over(frame) - first + 1).alias("lines"),
            F.xxhash64(F.first("own").over(frame), others).alias("hash"), F.sum("size").over(frame).alias("chars"),
            ((F.sum("words").over(frame) >= words) & ~F.bool_and("long").over(frame)).alias("counts"))

    runs = lines.select("id", "version", run(row.orderBy("before").rangeBetween(0, words - 1)).alias("onwards"),
                        run(row.orderBy("until").rangeBetween(1 - words, 0)).alias("back"))
    return (runs.select("id", "version", F.explode(F.array_distinct(F.array("onwards", "back"))).alias("r"))
            .filter("r.counts").select("id", "version", "r.first", "r.lines", "r.hash", "r.chars"))


def repeated_lines(texts: DataFrame, **chunking: int) -> DataFrame:
    """Lines of repeated pieces, each with the earlier line that it should equal: ``id, version, line, source``.

    Earlier means a smaller id, then a smaller version, then further up.  A piece
    may not overlap the one it repeats.
    """
    long_line_words = chunking.get("long_line_words", LONG_LINE_WORDS)
    pieces = materialize(
        chunk_pieces(texts, **chunking).unionByName(run_pieces(texts, long_line_words=long_line_words)),
        new_output_dir(texts.sparkSession, "line-pieces"))
    alike = ["hash", "chars", "lines"]
    seen = (pieces.groupBy(alike).agg(F.count("*").alias("times"), F.min(F.struct("id", "version", "first")).alias("of"))
            .filter("times > 1").drop("times"))
    own = ((F.col("id") == F.col("of.id")) & (F.col("version") == F.col("of.version"))
           & (F.col("first") < F.col("of.first") + F.col("lines")))
    return (pieces.join(seen, alike).filter(~own)
            .select("id", "version", "first", "of", F.explode(F.sequence(F.lit(0), F.col("lines") - 1)).alias("k"))
            .groupBy("id", "version", (F.col("first") + F.col("k")).alias("line"))
            .agg(F.min(F.struct("of.id", "of.version", (F.col("of.first") + F.col("k")).alias("line"))).alias("source")))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                             **chunking: int) -> DataFrame:
    """Cut repeated passages out of ``text``; all rows and all other columns stay as they are.

    Texts without a repeated passage are unchanged, null ones included.  A text
    made of nothing else becomes empty.  Different texts under one id are
    different documents; rows that repeat both id and text count as one and stay
    alike.  Rows without an id are left alone.
    """
    texts = _documents(docs, id_column, text)
    found = materialize(repeated_lines(texts, **chunking), new_output_dir(docs.sparkSession, "repeated-lines"))
    wanted = found.groupBy("source.id", "source.version").agg(F.collect_set("source.line").alias("wanted"))
    bodies = (texts.join(wanted, ["id", "version"])
              .select("id", "version", F.explode(_let(_lines(F.col("text")), lambda lines: F.transform(
                  "wanted", lambda k: F.struct(k.alias("line"), F.get(lines, k).alias("body"))))).alias("s"))
              .select(F.struct("id", "version", "s.line").alias("source"), "s.body").dropDuplicates(["source"]))
    cuts = (found.join(bodies, "source").groupBy(F.col("id").alias("__cut_id"), F.col("version").alias("__cut_version"))
            .agg(F.collect_list(F.struct("line", "body")).alias("__cut")))

    def rest(lines: Column) -> Column:
        equal = F.transform(F.filter("__cut", lambda c: F.get(lines, c["line"]) == c["body"]), lambda c: c["line"])
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), equal)
        return F.array_join(F.transform(kept, lambda k: F.get(lines, k)), "\n")

    joined = docs.join(cuts, (docs[id_column] == cuts["__cut_id"]) & (F.xxhash64(docs[text]) == cuts["__cut_version"]), "left")
    cut = F.when(F.col("__cut").isNull(), docs[text]).otherwise(_let(_lines(docs[text]), rest))
    return joined.select(*(cut.alias(c) if c == text else docs[c] for c in docs.columns))


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier document already holds."""
    docs = remove_repeated_passages(read_table(spark, folder, "documents"))
    return docs.withColumn("n_chars", F.length("text").cast("long"))
