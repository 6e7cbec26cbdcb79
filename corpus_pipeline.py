"""Prepare a table of documents for training, stage by stage.

STAGES lists the stages in order. Each takes (spark, docs, folder), where docs is what
the stage before has kept and folder holds the other tables, and returns a
DataFrame. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.decontamination import find_contamination
from barwise.llm.line_dedup import remove_repeated_lines
from barwise.llm.packing import pack
from barwise.llm.quality import quality_column
from barwise.llm.queries import is_contaminated, tokenizer_path
from barwise.llm.simhash import near_duplicates
from barwise.session import ship_package, write_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    ship_package(spark)
    return docs.filter(quality_column(F.col("text"))["kept"])


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut repeated passages of lines out of the texts; a text that they made up entirely goes."""
    others = F.struct(*(c for c in docs.columns if c != "text"))
    cut = remove_repeated_lines(docs.select("doc_id", "text", others.alias("others")))
    left = cut.filter((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")).select("text", "others.*")
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """(row, row_key): each document whole, and a number that no two rows share; ids may be missing or repeated.

    The table is written, as the numbers could otherwise differ each time they are worked out.
    """
    return write_table(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("row_key")),
                       "keyed-documents")


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the least id, or any if none has an id."""
    keyed = with_row_keys(docs)
    # rows without an id come last
    order = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("doc_id"), "row_key")
    groups = near_duplicates(keyed.select(order.alias("place"), "row.text"), id_col="place")
    first = groups.filter("place.row_key = component_id.row_key").select("place.row_key")
    return keyed.join(first, "row_key", "left_semi").select("row.*")


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    keyed = with_row_keys(docs)
    found = find_contamination(keyed.select("row_key", "row.text"), spark.read.parquet(f"{folder}/benchmark.parquet"), id_col="row_key")
    dirty = found.filter(is_contaminated(F.col("n_hit"), F.col("n_words"))).select("row_key")
    # the rows to drop grow with the documents, so they are never sent to all tasks
    return keyed.join(dirty.hint("merge"), "row_key", "left_anti").select("row.*")


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of the documents into training sequences."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_dedup),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
