"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it left and returns them in
the same columns; the last returns the packed pieces.  ``run`` writes every
stage's result to the session's shared folder and reads it back, so a stage is
done once and a lost executor repeats only part of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import line_dedup, packing, personal_data, quality, simhash
from quarry.session import new_output_dir
from quarry.sources.tables import materialize, read_table


def _measured(docs: DataFrame) -> DataFrame:
    """Keep the column of text lengths true after texts were changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return quality.keep_good_documents(spark, docs, sf_dir)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of texts that an earlier document holds as well."""
    return _measured(line_dedup.remove_repeated_passages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _measured(docs.withColumn("text", personal_data.redact(spark, "text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack(spark, docs)


STAGES = [
    ("quality", drop_low_quality),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), new_output_dir(spark, f"pipeline-{name}"))
    return docs
