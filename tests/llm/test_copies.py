"""Operators that compare documents with each other, against brute force."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from barwise.llm import line_dedup, simhash
from barwise.llm.chunk_dedup import MIN_CHUNK, remove_repeated_chunks, spans
from barwise.llm.components import connected_components
from barwise.llm.decontamination import find_contamination
from barwise.llm.line_dedup import remove_repeated_lines
from barwise.llm.suffix_dedup import remove_repeated_strings
from tests.llm.conftest import prose


def groups(n, links):
    names = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(names[a], names[b])
            changed |= names[a] != low or names[b] != low
            names[a] = names[b] = low
    return names


def test_fingerprints_follow_the_definition(docs, rows):
    found = {r["text"]: r["fingerprint"] for r in docs.select(
        "text", simhash.fingerprint_column(F.col("text")).alias("fingerprint")).collect()}
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[text] % (1 << 64) == bits


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_balls_link_all_near_fingerprints(spark, max_bits):
    rng = np.random.default_rng(4)
    prints = rng.integers(0, 1 << 63, 60, dtype=np.uint64).tolist()
    for _ in range(240):
        flips = sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 5), replace=False))
        prints.append(prints[rng.integers(0, len(prints))] ^ flips)
    prints = sorted(set(prints))
    wanted = groups(len(prints), [(a, b) for a in range(len(prints)) for b in range(a)
                                  if (prints[a] ^ prints[b]).bit_count() <= max_bits])
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    places = {p: n for n, p in enumerate(signed)}
    links = [(places[r["a"]], places[r["b"]]) for r in simhash.near_fingerprints(table, max_bits).collect()]
    assert groups(len(prints), links) == wanted


def test_near_duplicates_name_groups_by_least_id(docs, rows):
    found = simhash.near_duplicates(docs).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(i for i, _ in rows)
    by_id = defaultdict(set)
    for r in found:
        by_id[r["component_id"]].add(r["fingerprint"])
    prints = [r["fingerprint"] % (1 << 64) for r in found]
    wanted = groups(len(found), [(a, b) for a in range(len(found)) for b in range(a)
                                 if (prints[a] ^ prints[b]).bit_count() <= 3])
    least = {}
    for r, g in zip(found, wanted, strict=True):
        if r["doc_id"] is not None:
            least[g] = min(least.get(g, r["doc_id"]), r["doc_id"])
    assert all(r["component_id"] == least.get(g) for r, g in zip(found, wanted, strict=True))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200), (300, 299)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {299: 299, 300: 299}


@pytest.mark.parametrize("part", [7, 1000])
def test_contamination_matches_a_search(spark, docs, rows, passage, monkeypatch, part):
    monkeypatch.setattr("barwise.llm.decontamination.PART_WORDS", part)
    words = passage.split()
    items = [(1, passage), (2, " ".join(words[:20]).upper()), (10, "Lorin  misk"), (3, ""), (4, None), (5, " ".join(words[5:40])),
             (5, " ".join(words[5:40])), (6, "nowhere " * 20), (7, "lo " * 15), (8, " ".join(words[:12]) + " other")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = find_contamination(docs, bench).collect()

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for item, text in items:
        own = split(text)
        for i in range(max(len(own) - 12, 1) if own else 0):
            windows[tuple(own[i:i + 13])].add(str(item))
    wanted = Counter()
    for i, text in rows:
        own, hit, held = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if tuple(own[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    held |= windows[tuple(own[at:at + size])]
        wanted[i, len(own), len(hit), tuple(sorted(held))] += 1
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in found) == wanted
    assert sum(n > 0 for _, _, n, _ in wanted) > 12


def test_repeated_strings_match_a_search(docs, rows):
    found = remove_repeated_strings(docs).collect()
    texts = [(t or "").encode() for _, t in rows]
    starts = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    wanted = Counter()
    for (i, _), text in zip(rows, texts, strict=True):
        gone = np.zeros(len(text) + 1, dtype=bool)
        for at in range(len(text) - 199):
            if starts[text[at:at + 200]] > 1:
                gone[at:at + 200] = True
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        wanted[i, len(text), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0]), kept] += 1
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found) == wanted


def test_repeated_chunks_leave_one_copy(docs, rows, passage):
    found = remove_repeated_chunks(docs)
    kept = found.collect()
    assert Counter(r["doc_id"] for r in kept) == Counter(i for i, _ in rows)
    texts = dict(rows)
    assert all(r["text"] == texts[r["doc_id"]] for r in kept if not r["n_removed"] and r["doc_id"] is not None)
    # every chunk of the input is still somewhere, and a shared passage in one place only
    left = b"\0".join((r["text"] or "").encode() for r in kept)
    middle = passage[150:250].encode()
    assert left.count(middle) == 1
    shared = [r for r in kept if r["doc_id"] is not None and passage in (texts[r["doc_id"]] or "")]
    assert sum(r["n_removed"] > 0 for r in shared) >= len(shared) - 1


def test_repeated_chunks_match_a_plain_search(spark):
    rng = random.Random(4)
    common = prose(rng, 120)  # in every text, so its chunks are most of all
    texts = [f"{prose(rng, rng.randint(0, 60))} {common} {prose(rng, 5)}" for _ in range(300)] + [None, "", common, common]
    found = {r["doc_id"]: r for r in remove_repeated_chunks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)).collect()}
    holders, gone = Counter(), Counter()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        chunks = [data[a:b] for a, b in spans(data)]
        holders.update(c for c in chunks if len(c) >= MIN_CHUNK)
        left = (found[i]["text"] or "").encode()
        assert (found[i]["n_bytes"], found[i]["n_chunks"]) == (len(data), len(chunks))
        assert len(data) - len(left) == found[i]["n_removed"]
        at = 0
        for chunk in chunks:  # what is left holds the other chunks in their order
            if left.startswith(chunk, at) and (holders[chunk] or len(chunk) < MIN_CHUNK):
                at += len(chunk)
            else:
                gone[chunk] += 1
        assert at == len(left)
    assert max(holders.values()) > 250
    assert gone == Counter({chunk: n - 1 for chunk, n in holders.items() if n > 1})


def test_chunks_resist_insertions():
    text = " ".join(str(i * i) for i in range(3000)).encode()
    changed = text[:5000] + b"inserted" + text[5000:]
    before, after = ({t[a:b] for a, b in spans(t)} for t in (text, changed))
    assert b"".join(text[a:b] for a, b in spans(text)) == text
    assert len(before - after) < 6


def test_repeated_lines_leave_one_copy(spark, docs, rows, no_docs):
    block = "\n".join(f"made up line {i} of a long shared block" for i in range(30))
    texts = [f"first {i}\nsecond {i * 7}\n{block}\nlast {i}" for i in range(6)] + ["\n" * 40, "\n" * 40, None, ""]
    found = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    kept = {r["doc_id"]: r["text"] for r in found}
    assert sum((t or "").count("line 15 of") for t in kept.values()) == 1
    assert all(kept[i].startswith(f"first {i}\nsecond {i * 7}") and kept[i].endswith(f"last {i}") for i in range(6))
    assert [kept[i] for i in range(6, 10)] == texts[6:]
    whole = remove_repeated_lines(docs)
    assert whole.columns == [*docs.columns, "n_lines", "n_removed_lines"]
    assert Counter(r["doc_id"] for r in whole.collect()) == Counter(i for i, _ in rows)


def test_short_passages_are_found_in_other_surroundings(spark):
    rng = random.Random(2)
    own = iter(range(10**6))
    passages = [[f"made up line {i} of passage {n}" for i in range(2 + n % 4)] for n in range(240)]
    common = "a line that many texts share"
    texts = []
    for copy in range(3):
        order = rng.sample(passages, len(passages))
        for at in range(0, len(order), 8):
            lines = []
            for passage in order[at:at + 8]:
                lines += [f"line {next(own)}" for _ in range(rng.randint(1, 3))] + [common] + [f"line {next(own)}"] + passage
                lines += [""] * rng.randint(0, 2)
            texts.append("\n".join([*lines, f"line {next(own)}"]))
    found = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    lines = Counter(line for r in found for line in r["text"].split("\n") if line)
    assert lines[common] == 3 * len(passages)
    assert all(lines[f"line {i}"] == 1 for i in range(next(own)))
    assert min(lines[line] for passage in passages for line in passage) == 1
    gone = [sum(3 - lines[line] for line in passage) / (2 * len(passage)) for passage in passages]
    assert sum(share == 1 for share in gone) >= 0.9 * len(passages)
    assert all(r["n_lines"] - r["n_removed_lines"] == len(r["text"].split("\n")) for r in found)


def test_lines_go_only_where_the_bytes_are_equal(spark, monkeypatch):
    # With names of one byte, most chunks share theirs with different ones.
    monkeypatch.setattr(line_dedup, "NAME_BYTES", 1)
    texts = ["\n".join(f"made up line {i} of text {n}" for i in range(40)) for n in range(30)]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == dict(enumerate(texts))


def test_empty_tables(spark, docs, no_docs):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(no_docs, bench).count() == 0
    assert find_contamination(docs, bench).filter("n_hit > 0").count() == 0
    for operator in (remove_repeated_chunks, remove_repeated_lines, remove_repeated_strings, simhash.near_duplicates):
        assert operator(no_docs).count() == 0
