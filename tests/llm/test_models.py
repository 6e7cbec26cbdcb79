"""The language model against a plain version, and the toxicity model on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from barwise.llm.hash_tables import packed, unpacked
from barwise.llm.language_model import discounts, score_texts, train
from barwise.llm.toxicity import Network, choose_texts, fit, fit_on_sample, score_toxicity
from tests.llm.conftest import prose


def plain_model(texts):
    """The same trigram model as dictionaries; returns the chance of a word after two others."""
    triples = Counter()
    for text in texts:
        words = [b"", b"", *(text or "").encode().lower().split(), b""]
        triples.update(zip(words, words[1:], words[2:], strict=False))
    pairs = Counter(x[1:] for x in triples)
    levels = [Counter(x[1:] for x in pairs), pairs, triples]
    cuts = [discounts([sum(n == k for n in level.values()) for k in range(1, 5)]) for level in levels]
    sums, spared = Counter(), Counter()
    for level, cut in zip(levels, cuts, strict=True):
        for run, n in level.items():
            sums[run[:-1]] += n
            spared[run[:-1]] += cut[min(n, 3)]

    def chance(*run):
        shorter = chance(*run[1:]) if len(run) > 1 else 1 / (len(levels[0]) + 1)
        if run[:-1] not in sums:
            return shorter
        n = levels[len(run) - 1][run]
        return (n - cuts[len(run) - 1][min(n, 3)] + spared[run[:-1]] * shorter) / sums[run[:-1]]

    return chance, {word for word, in levels[0]}


def test_language_model_matches_the_plain_one(docs, rows):
    learnt = docs.filter("doc_id % 3 != 0")
    texts = [t for i, t in rows if i is not None and i % 3]
    chance, words = plain_model(texts)
    for before in ((b"", b""), (b"", b"karin"), (b"unseen", b"karin"), (b"karin", b"unseen")):
        assert sum(chance(*before, w) for w in words) + chance(*before, b"unseen") == pytest.approx(1)
    found = {r["doc_id"]: r for r in score_texts(docs, train(learnt)).collect()}
    counts = Counter(w for t in texts for w in [*(t or "").encode().lower().split(), b""])
    total = sum(counts.values())
    known = {}
    for i, text in rows:
        if i is None or len(text or "") > 3000:
            continue
        own = [*(text or "").encode().lower().split(), b""]
        row = found[i]
        assert (row["n_tokens"], row["train_tokens"]) == (len(own), total)
        assert row["n_known"] == sum(w in counts for w in own)
        assert row["base_score"] == pytest.approx(sum(
            math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        links = list(zip([b"", b"", *own], [b"", *own], own, strict=False))
        for link in links:
            known.setdefault(link, math.log10(chance(*link)))
        assert row["score"] == pytest.approx(sum(known[link] for link in links))


def test_smoothed_word_frequencies_sum_to_one(spark):
    model = train(spark.createDataFrame([("some made up words",), ("more words",)], "text string"))
    texts = ["", "some", "made", "up", "words", "more", "unseen"]
    end, *others = model.score(texts)["base_score"]
    assert 10 ** end + sum(10 ** (score - end) for score in others) == pytest.approx(1)


def test_a_model_of_nothing_scores_every_text(docs, no_docs):
    scores = score_texts(docs, train(no_docs))
    assert scores.filter("score IS NULL OR isnan(score) OR n_known > 0").count() == 0
    assert score_texts(no_docs, train(docs)).count() == 0


def test_network_gradients_match_differences():
    network, rng = Network(), np.random.default_rng(3)
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    x, lengths, toxic = rng.normal(size=(5, 6, 4)), np.array([6, 3, 1, 0, 5]), np.array([1, 0, 1, 0, 1])

    def loss():
        p = network.forward(x, lengths)
        return -np.mean(toxic * np.log(p) + (1 - toxic) * np.log(1 - p))

    for name, gradient in network.gradients(x, lengths, toxic).items():
        weights = network.weights[name]
        at = tuple(rng.integers(0, n) for n in weights.shape)
        weights[at] += 1e-3
        above = loss()
        weights[at] -= 2e-3
        assert gradient[at] == pytest.approx((above - loss()) / 2e-3, abs=1e-4)
        weights[at] += 1e-3


def test_toxicity_on_held_out_texts(spark, docs, no_docs):
    rng = random.Random(2)
    rows = []
    for i in range(500):
        words = prose(rng, rng.randint(30, 300)).split(" ")
        for _ in range(4 * (i % 4 == 0)):  # made-up slurs that share their beginning
            words.insert(rng.randrange(len(words)), "grumph" + rng.choice(["a", "el", "ish", "or"]) + rng.choice("xyz"))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_on_sample(table.filter("doc_id < 350"), table)
    scores = dict(score_toxicity(table.filter("doc_id >= 350"), model).collect())
    right = sum((s >= 0.7) == (i % 4 == 0) for i, s in scores.items())
    assert right >= 0.95 * len(scores)
    odd = [r["score"] for r in score_toxicity(docs, model).collect()]
    assert all(0 <= s <= 1 for s in odd)
    alone = fit_on_sample(no_docs, table)
    assert score_toxicity(docs, alone).filter("score != 0").count() == 0


def test_chosen_texts_are_different_and_evenly_labelled(spark):
    rows = [(i, f"made-up text {i if i % 3 else 0}", i % 2 if i % 5 else None) for i in range(3000)]
    table = spark.createDataFrame([*rows, rows[1], (None, "no id", 1)], "doc_id long, text string, toxic int")
    names = {"id_col": "doc_id", "text_col": "text", "label_col": "toxic"}
    chosen = choose_texts(table, table, per_class=100, **names).collect()
    assert [sum(r["toxic"] == label for r in chosen) for label in (0, 1)] == [100, 100]
    pairs = {(t, y) for i, t, y in rows if y is not None}
    everything = [(r["text"], r["toxic"]) for r in choose_texts(table, table, per_class=5000, **names).collect()]
    assert len(everything) == len(pairs) and set(everything) == pairs


@pytest.mark.parametrize("n", range(1, 6))
def test_few_labelled_texts_are_enough_for_scores(n):
    # made-up texts; the first is labelled toxic
    model = fit(["you vile fool", "a nice day", "some rain", "", None][:n], [1, 0, 0, 0, 0][:n])
    assert all(0 <= x <= 1 for x in model.score(["you vile fool", "a nice day", "", None]))


def test_packed_numbers_come_back():
    rng = np.random.default_rng(1)
    columns = [rng.integers(-2**63, 2**63 - 1, 1000), rng.integers(0, 9, 1000)]
    at = rng.integers(0, 5, 1000).astype(np.int32)
    for bucket, group in packed(at, columns).groupby("bucket"):
        for before, after in zip(columns, unpacked(pd.concat([group, group]), 2), strict=True):
            assert after.tolist() == 2 * before[at == bucket].tolist()
