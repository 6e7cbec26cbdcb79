"""Quality rules, licence scans and packing against plain versions."""

import os
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barwise.llm.licenses import TEMPLATES, LicenseScanner, SuffixAutomaton, license_column
from barwise.llm.packing import WordTokenizer, pack
from barwise.llm.quality import quality_column


def by_text(rows):
    return {r["text"]: r for r in rows}


def test_quality_counts_match_plain_counts(docs, rows):
    found = by_text(docs.select("text", quality_column(F.col("text")).alias("q")).select("text", "q.*").collect())
    assert len(found) == len({t for _, t in rows})
    for text, row in found.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = {w for w, n in Counter(windows).items() if n > 1}
        inside = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert row["n_words"] == len(words) and row["n_repeat_words"] == len(inside)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
        assert not (row["kept"] and row["base_failed"])


def test_compression_bands_reject_repetition_and_noise(spark):
    rng = np.random.default_rng(1)
    noise = " ".join("".join(chr(c) for c in rng.integers(0x4E00, 0x9FFF, 20)) for _ in range(200))
    table = " ".join(f"row {i % 10} value {i} end of this very same row" for i in range(400))
    docs = spark.createDataFrame([(noise,), (table,)], "text string")
    judged = docs.select(quality_column(F.col("text")).alias("q")).select("q.*").collect()
    assert [r["kept"] for r in judged] == [False, False]
    assert not judged[0]["base_failed"]


def test_one_bad_passage_rejects_a_long_text(spark):
    rng = random.Random(6)
    # made-up words, and made-up encoded and repetitive passages between them
    long = " ".join("".join(rng.choices(string.ascii_lowercase[:16], k=rng.randint(3, 9))) for _ in range(6000))
    encoded = "".join(rng.choices(string.ascii_letters + string.digits + "+/", k=10000))
    texts = [long[:40000], long[:15000] + encoded + long[15000:30000], long[:14000] + "0123456789" * 1200 + long[14000:28000]]
    docs = spark.createDataFrame(list(enumerate(texts)), "i long, text string")
    judged = docs.select("i", quality_column(F.col("text")).alias("q")).select("i", "q.*").orderBy("i").collect()
    assert all(0.35 <= r["ratio"] <= 0.65 and not r["base_failed"] for r in judged)
    assert [r["kept"] for r in judged] == [True, False, False]


def test_license_phrases_match_a_search(spark, docs):
    # made-up sentences around real phrases
    made = ["The MIT   License; mit-license! Apache\nLicense", "general public general public license", "mit licenses"]
    both = docs.select("text").unionByName(spark.createDataFrame([(t,) for t in made], "text string"))
    for row in both.select("text", license_column(F.col("text")).alias("f")).select("text", "f.*").collect():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(i, label) for phrase, label in
                  (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
                  for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert row["first_word"] == min((i for i, _ in places), default=None)
        assert row["last_word"] == max((i for i, _ in places), default=None)
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))


def test_automaton_finds_longest_runs():
    sequences = [s.split() for s in ("a b c d a b e", "b c d d a", "a a a b")]
    automaton = SuffixAutomaton(sequences)
    words = "x a b c d d a b e a a a a b z".split()
    runs = {(first, size) for first, size, number, start in automaton.runs(words, 2)
            if sequences[number][start:start + size] == words[first:first + size]}

    def held(a, b):
        return any(s[i:i + b - a] == words[a:b] for s in sequences for i in range(len(s)))

    longest = {(a, b - a) for b in range(1, len(words) + 1) for a in range(b)
               if b - a >= 2 and held(a, b) and not (a and held(a - 1, b)) and not (b < len(words) and held(a, b + 1))}
    assert runs == longest


@pytest.mark.parametrize("number", range(len(TEMPLATES)))
def test_edited_license_texts_get_their_own_label_only(number):
    label, text = TEMPLATES[number]
    words = text.split()
    words[len(words) // 3] = "otherwise"
    row = LicenseScanner().scan(f"Some words before. {' '.join(words)} And after.")
    assert set(row[5].split(",")) - set(row[4].split(",")) == {label} - set(row[4].split(","))
    assert 0.7 < row[6] < 1


def test_sentences_of_other_licenses_get_no_label():
    # made-up notices that only sound like those of known licences
    for text in ("This work is licensed under the Creative Commons Attribution 4.0 licence.", "Released under the MIT Press imprint.",
                 "Licensed under the Apache Foundation rules.", "You can redistribute it and/or modify it under the terms of our contract."):
        assert LicenseScanner().scan(text)[4:6] == ("", "")


def test_labels_and_scores_follow_plain_coverage():
    """A template's score is the share of its words in runs that the text holds too."""
    rng = random.Random(9)
    for label, text in TEMPLATES:
        words = re.findall(r"[a-z0-9]+", text.lower())
        for kept in (0.3, 0.6, 0.9):
            cut = words[:int(len(words) * kept)]
            row = LicenseScanner(templates=((label, text),), phrases={}).scan(" ".join([rng.choice(["xx", "yy"]), *cut, "zz"]))
            assert row[6] == pytest.approx(len(cut) / len(words), abs=0.12)
            assert row[5] == (label if row[6] >= 0.5 else "")


def test_packed_pieces_restore_every_document(docs, rows):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "word_bpe_49k.json")
    pieces = pack(docs, path, window=256, open_windows=4, min_piece=16).collect()
    library = Tokenizer.from_file(path)
    texts = dict(rows)
    wanted = Counter((i, tuple([*library.encode(t or "", add_special_tokens=False).ids, 1])) for i, t in rows)
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault((p["doc_id"], p["doc_tokens"]), []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    assert {i for i, _ in by_doc} == set(texts)
    assert sum(p["length"] for p in pieces) == sum(len(ids) * n for (_, ids), n in wanted.items())
    for (i, total), own in by_doc.items():
        if i is None or sum(n for (k, _), n in wanted.items() if k == i) > 1:
            continue  # pieces of repeated rows cannot be told apart
        starts = {p["start"]: np.frombuffer(p["ids"], "<u4").tolist() for p in own}
        text = [ids for start in sorted(starts) for ids in starts[start]]
        assert len(text) == total and (i, tuple(text)) in wanted
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 256
    assert sum(p["length"] for p in pieces) > 0.95 * 256 * len(by_sequence) - 256


def test_empty_tables(no_docs):
    assert no_docs.select(quality_column(F.col("text")), license_column(F.col("text"))).count() == 0
    if os.environ.get("TOKENIZER_DIR"):
        assert pack(no_docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
