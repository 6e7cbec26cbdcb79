"""SimHash near-duplicates by meet-in-the-middle ball hashing.

Two fingerprints within three bits of each other have a number between them: at
most two bits from one and one bit from the other. Every fingerprint emits the
numbers around it, and those that meet at one number are near each other.

Three observations keep the balls small without losing a pair:

- fingerprints an odd number of bits apart differ in parity, so only those with an
  even number of bits set need emit numbers two bits away;
- of any three bits two lie in the same half of the word, so pairs of bits are
  flipped only within a half;
- fingerprints that meet at a number link to one of them, not to each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.buckets import bucket_count, bucket_of, deal, exchange, gathered
from barwise.llm.components import connected_components
from barwise.llm.text import spaced_words
from barwise.session import ship_package, write_table

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
BATCH = 2000

SINGLE = np.array([1 << i for i in range(BITS)], dtype=np.uint64)
PAIRS = np.array([1 << i | 1 << j for half in (range(32), range(32, 64)) for i, j in combinations(half, 2)],
                 dtype=np.uint64)
FLIPS = np.sort(np.concatenate([[np.uint64(0)], SINGLE, PAIRS]))


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """The 64-bit fingerprint of a text's shingles, repeats included; without words it is zero."""
    words = spaced_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    width = min(shingle_words, len(words))
    stops = (ends[width - 1:] - 1).tolist()
    counts = np.zeros(BITS, dtype=np.int64)
    total = len(stops)
    for low in range(0, total, 1 << 16):
        part = slice(low, low + (1 << 16))
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed)
                           for a, b in zip(starts[part].tolist(), stops[part], strict=False)], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words, seed) for t in texts], dtype=np.uint64).view(np.int64))

    return fingerprints(text)


def balls(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number, fingerprint, whether it is over half of ``max_bits`` away) for all emitted numbers."""
    near = np.concatenate([[np.uint64(0)], SINGLE if max_bits > 1 else SINGLE[:0]])
    pairs = {1: SINGLE, 2: SINGLE[:0], 3: PAIRS}[max_bits]
    even = prints[np.bitwise_count(prints) % 2 == 0]
    numbers = [(prints[:, None] ^ near).ravel(), (even[:, None] ^ pairs).ravel()]
    owners = [np.repeat(prints, len(near)), np.repeat(even, len(pairs))]
    far = np.repeat([False, True], [len(numbers[0]), len(numbers[1])])
    return np.concatenate(numbers), np.concatenate(owners), far


def meetings(numbers: np.ndarray, owners: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that meet at a number.

    With three bits allowed, all that stand at most one bit away are within two
    bits of each other, and within three of those two bits away. Each thus links
    to the first of them. Where all stand far away there is no link here: such a
    pair is either too far apart or meets elsewhere.
    """
    order = np.lexsort((far, numbers))
    numbers, owners, far = numbers[order], owners[order], far[order]
    first = np.concatenate([[True], numbers[1:] != numbers[:-1]]) if len(numbers) else np.zeros(0, bool)
    heads = np.flatnonzero(first)[np.cumsum(first) - 1]
    linked = ~first & ~far[heads]
    return owners[linked], owners[heads[linked]]


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` (at most 3) bits."""
    if not 0 < max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3")
    buckets = bucket_count(prints.sparkSession)

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for low in range(0, len(values), BATCH):
                numbers, owners, far = balls(values[low:low + BATCH], max_bits)
                flips = np.searchsorted(FLIPS, numbers ^ owners).astype("<u2")
                yield deal(bucket_of(numbers, buckets), {"numbers": numbers, "flips": flips})

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        numbers = gathered(group, "numbers", "<u8")
        flipped = FLIPS[gathered(group, "flips", "<u2")]
        a, b = meetings(numbers, numbers ^ flipped, np.bitwise_count(flipped) > max_bits // 2)
        far = np.bitwise_count(a ^ b) > max_bits
        if far.any():
            raise AssertionError("fingerprints too far apart met")
        links = np.unique(np.stack([a, b], axis=1).view(np.int64), axis=0)
        return pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})

    # A small table of fingerprints would otherwise be read, and its balls made, in a few tasks.
    # Each task sends a row to every bucket, so there are only as many tasks as batches.
    tasks = min(buckets, prints.count() // BATCH + 1)
    return exchange(prints.repartition(tasks), emit, "bucket int, numbers binary, flips binary", meet, "a long, b long")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint and the least id of its group of near-duplicates.

    Returns (id, ``fingerprint`` as a signed number, ``component_id``), one row per
    input row. Documents whose fingerprints differ in ``max_bits`` bits or fewer
    are linked, and groups are what links reach. Texts without words share the
    fingerprint zero. Rows with a null id are grouped too, but name no group
    unless it has no other id.
    """
    ship_package(docs.sparkSession)
    marked = write_table(docs.select(
        F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint")),
        "fingerprints")
    prints = write_table(marked.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-fingerprints")
    groups = write_table(connected_components(near_fingerprints(prints.select("fingerprint"), max_bits)), "groups")
    named = (prints.join(groups, prints["fingerprint"] == groups["node"], "left")
             .withColumn("component", F.coalesce("component", "fingerprint")))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    names = named.join(least, "component").select("fingerprint", "component_id")
    return marked.join(names, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
