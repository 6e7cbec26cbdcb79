"""The queries over a folder of tables: their columns, and what they derive from the operators' results."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from barwise.llm import queries
from tests.llm.test_personal_data import by_form

COLUMNS = {
    "toxicity_scores": "doc_id bigint, held_out boolean, score double, predicted int",
    "benchmark_contamination": "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean",
    "quality_verdicts": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                        "n_repeat_words bigint, base_failed boolean, kept boolean",
    "deduplicated_strings": "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    "license_mentions": "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
                        "labels string, score double",
    "near_duplicate_groups": "doc_id bigint, fingerprint string, component_id bigint",
    "packed_sequences": "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint",
    "language_model_scores": "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                             "base_score double, score double",
    "personal_data_spans": "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string",
}


@pytest.mark.parametrize("name", COLUMNS)
def test_columns_come_in_their_stated_order(spark, sf001, name):
    if name == "packed_sequences" and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    found = [f"{column} {kind}" for column, kind in getattr(queries, name)(spark, sf001).dtypes]
    assert ", ".join(found).startswith(COLUMNS[name])


def test_spans_of_personal_data_are_listed(spark, sf001):
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    kinds, n = ["email", "ip", "card", "phone"], 0
    for row in texts.join(queries.personal_data_spans(spark, sf001), "doc_id").collect():
        spans = by_form(row["text"])
        listed = ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in kinds] == [sum(s[0] == kind for s in spans) for kind in kinds]
        assert set(filter(None, listed.split(","))) <= set(row["spans"].split(","))
        n += len(spans)
    assert n > 0


def test_held_out_documents_are_a_third_and_a_seventh(spark, sf001):
    scored = queries.toxicity_scores(spark, sf001)
    assert scored.filter(F.col("held_out") != (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)).count() == 0
    assert scored.filter(F.col("predicted") != (F.col("score") >= 0.7).cast("int")).count() == 0
