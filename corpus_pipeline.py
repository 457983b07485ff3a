"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, and is written before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.boilerplate import drop_boilerplate_lines
from courtline.llm.decontamination import find_benchmark_passages
from courtline.llm.language_id import UNDETERMINED, fit_language_model, identify_languages
from courtline.llm.near_duplicates import near_duplicate_groups
from courtline.llm.packing import pack_documents
from courtline.llm.tables import stored
from courtline.operators.common import small_side
from courtline.session import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text; texts without a clear language go."""
    found = identify_languages(docs, fit_language_model(docs))
    return found.where((F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous")).withColumn(
        "lang", F.col("lang_pred")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out the lines that a source repeats on many documents; every document stays."""
    return drop_boilerplate_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, the first one stays.

    Rows are told apart by their place in ``docs``, a stored table, so a copy goes even if it
    repeats the id of the other one or has none.
    """
    rows = docs.withColumn("__row", F.monotonically_increasing_id())
    copies = near_duplicate_groups(rows, id_col="__row").where("__row != component_id").select("__row")
    return rows.join(small_side(copies, 2_000_000), "__row", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go."""
    found = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("spans") == 0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, and their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
