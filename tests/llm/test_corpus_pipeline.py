"""Stages of the corpus pipeline on rows with missing and shared ids. All texts are made up for the tests."""

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.conftest import prose

SCHEMA = "doc_id long, text string, row_key string, n_lines int, n_chars long, place string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "k", 7, len(t or ""), "p") for i, t in rows], SCHEMA)


def kept(stage, docs, folder):
    found = stage(docs.sparkSession, docs, folder)
    assert found.columns == docs.columns
    rows = found.collect()
    assert all((r["row_key"], r["n_lines"], r["place"]) == ("k", 7, "p") for r in rows)
    return Counter((r["doc_id"], r["text"]) for r in rows)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, passage):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_one_row_of_each_group_stays(spark, folder):
    rng = random.Random(1)
    texts = [prose(rng, 80) for _ in range(4)]
    docs = table(spark, [(4, texts[0]), (3, texts[0]), (None, texts[0]), (5, texts[1]), (5, texts[1]), (None, texts[2]), (None, texts[2]), (6, texts[3])])
    assert kept(corpus_pipeline.near_dedup, docs, folder) == Counter([(3, texts[0]), (5, texts[1]), (None, texts[2]), (6, texts[3])])


def test_only_contaminated_rows_go(spark, folder, passage):
    rng = random.Random(2)
    clean = [prose(rng, 80) for _ in range(3)]
    docs = table(spark, [(1, passage), (1, clean[0]), (None, passage), (None, clean[1]), (2, clean[2]), (3, None), (3, "")])
    assert kept(corpus_pipeline.decontamination, docs, folder) == Counter([(1, clean[0]), (None, clean[1]), (2, clean[2]), (3, None), (3, "")])


def test_repeated_lines_are_cut_and_counted(spark, folder):
    rng = random.Random(3)
    own = [prose(rng, 30).replace("\n", " ") for _ in range(3)]
    shared = "\n".join(f"shared made up line {i}" for i in range(8))
    docs = table(spark, [(1, f"{own[0]}\n{shared}"), (None, f"{own[1]}\n{shared}\n{own[2]}"), (2, shared), (3, None), (4, "")])
    found = kept(corpus_pipeline.line_dedup, docs, folder)
    whole = "\n".join(text or "" for _, text in found)
    assert all(whole.count(f"shared made up line {i}") == 1 for i in range(8))
    assert all(text in whole for text in own)
    assert found[3, None] == found[4, ""] == 1
    assert all(r["n_chars"] == len(r["text"] or "") or r["text"] is None
               for r in corpus_pipeline.line_dedup(spark, docs, folder).collect())


def test_only_texts_that_pass_the_quality_rules_stay(spark, folder):
    good = prose(random.Random(4), 120)
    docs = table(spark, [(1, good), (1, good), (None, good), (2, "too short"), (3, "same words " * 200), (4, None), (5, "")])
    assert kept(corpus_pipeline.quality_rules, docs, folder) == Counter({(1, good): 2, (None, good): 1})


def test_all_stages_run_on_documents_and_on_none(spark, folder, rows):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = table(spark, rows)
    docs.write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
