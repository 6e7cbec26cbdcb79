"""The training-data operators applied to whole tables.

Each function takes (spark, folder) and reads ``documents.parquet`` and what else it
needs from the folder. The results carry digests where an operator returns texts or
token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.chunk_dedup import remove_repeated_chunks
from barwise.llm.decontamination import find_contamination
from barwise.llm.language_model import score_texts, train
from barwise.llm.licenses import license_column
from barwise.llm.line_dedup import remove_repeated_lines
from barwise.llm.packing import pack
from barwise.llm.personal_data import KINDS, find_personal_data
from barwise.llm.quality import quality_column
from barwise.llm.simhash import near_duplicates
from barwise.llm.suffix_dedup import remove_repeated_strings
from barwise.llm.toxicity import fit_on_sample, score_toxicity
from barwise.session import ship_package

TOXIC_FROM = 0.7
# A document is contaminated when at least one word in so many lies in benchmark text.
CONTAMINATED_ONE_IN = 20
TOKENIZER_FILE = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _remainder(doc_id: Column | str, modulus: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (CONTAMINATED_ONE_IN * n_hit >= n_words)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a third of the labels is held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_on_sample(docs.filter(_remainder("doc_id", 3) != 1), _table(spark, folder, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", (_remainder("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark passages in every document."""
    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by word counts, repetition and compression."""
    ship_package(spark)
    judged = _table(spark, folder, "documents").select("doc_id", quality_column(F.col("text")).alias("quality"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *(f"quality.{name}" for name in [*counts, "ratio", "bad_chunks", "n_chunks"]))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cut repeated chunks of lines out of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)


def deduplicated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every long string that has another copy out of every document."""
    found = remove_repeated_strings(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Find licence phrases and licence texts in every document."""
    ship_package(spark)
    found = _table(spark, folder, "documents").select("doc_id", license_column(F.col("text")).alias("found"))
    return found.select("doc_id", "found.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose fingerprints differ in few bits."""
    return near_duplicates(_table(spark, folder, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    pieces = pack(_table(spark, folder, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of six sevenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs.filter(_remainder("doc_id", 7) != 2))
    return score_texts(docs, model).select(
        "doc_id", (_remainder("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def deduplicated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Cut all but one copy of each repeated chunk out of every document."""
    return remove_repeated_chunks(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document, by its form and by what stands around it."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("by_form", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_personal_data(_table(spark, folder, "documents")).withColumn("by_form", F.filter("spans", lambda s: s["by_form"]))
    return found.select("doc_id", *map(counted, KINDS), F.sha2(listed(F.col("by_form")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
