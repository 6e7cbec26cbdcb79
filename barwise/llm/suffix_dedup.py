"""Suffix dedup: removing long strings that stand in more than one place.

Like suffix sorting by difference covers, this names and sorts only a sample of all
suffixes first. The sampled places form a difference cover: whatever the shift
between two copies of a string, the copies hold a pair of sampled places at the same
point, and within a known distance. Since only a fixed length matters, a suffix is
named by the hash of so many bytes; equal names stand side by side once sorted.

1. Sampled places are named by a prefix short enough to lie inside both copies.
   Where a name repeats, a copy may be near.
2. There, sampled places are named by the full length. A name that repeats covers its
   bytes, which settles the inside of long copies.
3. What remains are places near the ends of copies. They are all named by the full
   length, sorted, and merged with the names inside settled copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.buckets import exchange
from barwise.llm.hash_tables import (
    PARTS, ArrayFolder, bucket_bits, first_bits, flushes, joined, new_folder, places, split)
from barwise.llm.text import utf8
from barwise.session import ship_package

LENGTH = 200
PERIOD = 133
# A perfect difference set: every shift but zero is the difference of one pair, modulo PERIOD.
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)
BLOCK = 1 << 18
BATCH_BYTES = 1 << 21

BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 64, 256, dtype=np.uint64)
FACTOR = 0x9E3779B97F4A7C15
FINAL = np.uint64(0xD6E8FEB86659FD93)


def _power(k: int) -> np.uint64:
    return np.uint64(pow(FACTOR, k, 1 << 64))


def prefix_hashes(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A hash of ``length`` bytes from each of the sorted places, which must leave room for them."""
    out = np.empty(len(at), dtype=np.uint64)
    low = 0
    while low < len(at):
        first = int(at[low])
        high = int(np.searchsorted(at, first + BLOCK))
        own = at[low:high] - first
        # each step doubles how many bytes a value covers; the binary digits of length pick steps
        values, size, done = BYTE_VALUES[data[first:int(at[high - 1]) + length]], 1, 0
        total = np.zeros(len(own), dtype=np.uint64)
        while True:
            if length & size:
                total += values[own + done] * _power(done)
                done += size
            if 2 * size > length:
                break
            values = values[:-size] + values[size:] * _power(size)
            size *= 2
        out[low:high] = total
        low = high
    out = (out ^ (out >> np.uint64(32))) * FINAL
    return out ^ (out >> np.uint64(29))


@dataclass
class Texts:
    """Several texts in one row of bytes."""

    data: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Texts:
        return cls(np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([len(t) for t in texts], dtype=np.int64))

    def within(self, at: np.ndarray, length: int) -> np.ndarray:
        """The places from which ``length`` bytes stay inside one text."""
        return at[at + length <= self.stops[np.searchsorted(self.stops, at, side="right")]]

    def sampled(self, period: int, cover: tuple[int, ...], length: int) -> np.ndarray:
        """Places of the difference cover, counted from each text's start."""
        starts = np.concatenate([[0], self.stops[:-1]])
        periods = (self.stops - starts) // period + 1
        firsts = np.repeat(starts - np.concatenate([[0], np.cumsum(periods)[:-1]]) * period, periods)
        firsts = firsts + np.arange(periods.sum()) * period
        at = (firsts[:, None] + np.array(cover)).ravel()
        owner = np.repeat(np.arange(len(self.stops)), periods * len(cover))
        return at[at + length <= self.stops[owner]]

    def ranges(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Which bytes lie in any of the ranges, ends included."""
        edges = np.zeros(len(self.data) + 1, dtype=np.int32)
        np.add.at(edges, first, 1)
        np.add.at(edges, last + 1, -1)
        return np.cumsum(edges[:-1], dtype=np.int32) > 0


def text_groups(texts: list[str | None]) -> Iterator[list[bytes]]:
    """The texts' bytes in groups of bounded size, each text whole."""
    group, held = [], 0
    for data in map(utf8, texts):
        group.append(data)
        held += len(data)
        if held >= BATCH_BYTES:
            yield group
            group, held = [], 0
    if group:
        yield group


@dataclass
class RepeatedStrings:
    """Finds bytes covered by strings of ``length`` that stand in more than one place."""

    folder: ArrayFolder
    bits: int
    length: int = LENGTH

    @property
    def short(self) -> int:
        return self.length - PERIOD + 1

    def _known(self, name: str, hashes: np.ndarray) -> np.ndarray:
        """Which hashes a sorted table holds."""
        order = np.argsort(hashes)
        wanted, found = hashes[order], np.zeros(len(hashes), dtype=bool)

        def find(bucket: int, part: slice) -> None:
            found[order[part]] = places(self.folder.read(name, bucket, "<u8"), wanted[part])[1]

        self.folder.look_up(first_bits(wanted, self.bits), find)
        return found

    def short_names(self, texts: Texts) -> np.ndarray:
        return prefix_hashes(texts.data, texts.sampled(PERIOD, COVER, self.short), self.short)

    def near(self, texts: Texts) -> np.ndarray:
        """Sampled places whose short name repeats."""
        at = texts.sampled(PERIOD, COVER, self.short)
        return at[self._known("short", prefix_hashes(texts.data, at, self.short))]

    def long_names(self, texts: Texts) -> np.ndarray:
        return prefix_hashes(texts.data, texts.within(self.near(texts), self.length), self.length)

    def settled(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(covered bytes, places to settle, places inside covered strings) after the second step."""
        near = self.near(texts)
        full = texts.within(near, self.length)
        full = full[self._known("long", prefix_hashes(texts.data, full, self.length))]
        covered = texts.ranges(full, full + self.length - 1)
        starts = texts.within(np.flatnonzero(texts.ranges(np.maximum(near - PERIOD + 1, 0), near)), self.length)
        gaps = np.concatenate([[0], np.cumsum(~covered)])
        inside = gaps[starts + self.length] == gaps[starts]
        return covered, starts[~inside], starts[inside]

    def open_names(self, texts: Texts) -> np.ndarray:
        return prefix_hashes(texts.data, self.settled(texts)[1], self.length)

    def met_names(self, texts: Texts) -> np.ndarray:
        """Names inside covered strings that an open place has too."""
        names = prefix_hashes(texts.data, self.settled(texts)[2], self.length)
        return names[self._known("open-once", names)]

    def covered(self, texts: Texts) -> np.ndarray:
        """Which bytes lie in a repeated string."""
        covered, at, _ = self.settled(texts)
        names = prefix_hashes(texts.data, at, self.length)
        at = at[self._known("open-often", names) | self._known("met-often", names) | self._known("met-once", names)]
        return covered | texts.ranges(at, at + self.length - 1)

    def gather(self, source: DataFrame, names: Callable[[Texts], np.ndarray], repeated: str, single: str = "") -> None:
        """Sort the names of all texts into a table of repeated ones and, if wanted, one of the others."""

        def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            def keys(own: list[str | None]) -> np.ndarray:
                found = [names(Texts.of(group)) for group in text_groups(own)]
                return np.concatenate(found) if found else np.zeros(0, np.uint64)

            for hashes, counts in flushes(batches, keys):
                yield split(first_bits(hashes, self.bits), hashes, counts)

        def keep(group: pd.DataFrame) -> pd.DataFrame:
            bucket = int(group["bucket"].iloc[0])
            hashes, counts = joined(group, "<u8")
            self.folder.write(repeated, bucket, hashes[counts > 1])
            if single:
                self.folder.write(single, bucket, hashes[counts == 1])
            return pd.DataFrame({"n": [len(hashes)]})

        exchange(source, emit, PARTS, keep, "n long").agg(F.sum("n")).collect()


def find_repeated_strings(docs: DataFrame, text_col: str = "text", length: int = LENGTH) -> RepeatedStrings:
    """Sort names of all texts' strings; ``length`` must exceed the cover's period."""
    if length < PERIOD + 16:
        raise ValueError(f"length must be at least {PERIOD + 16}")
    spark = docs.sparkSession
    ship_package(spark)
    found = RepeatedStrings(new_folder(spark, "repeated-strings"), bucket_bits(spark), length)
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    found.gather(texts, found.short_names, "short")
    found.gather(texts, found.long_names, "long")
    found.gather(texts, found.open_names, "open-often", "open-once")
    # a name that only one open place has may still stand inside a settled copy
    found.gather(texts, found.met_names, "met-often", "met-once")
    return found


def remove_repeated_strings(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                            length: int = LENGTH) -> DataFrame:
    """All texts without the bytes that lie in a string of ``length`` bytes with another copy.

    Returns (id, ``n_bytes``, ``n_removed``, ``n_spans`` removed runs, ``kept`` as
    bytes), one row per input row. All copies go, also those within one text and in
    repeated rows; copies may overlap. A null text is an empty one.
    """
    found = find_repeated_strings(docs, text_col, length)

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for group in text_groups(list(batch)):
                texts = Texts.of(group)
                gone, low = found.covered(texts), 0
                for stop in texts.stops.tolist():
                    own, data = gone[low:stop], texts.data[low:stop]
                    runs = np.count_nonzero(np.diff(own, prepend=False) & own)
                    rows.append((len(own), np.count_nonzero(own), runs, data[~own].tobytes()))
                    low = stop
            yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    result = docs.select(F.col(id_col), cut(F.col(text_col).cast("string")).alias("result"))
    return result.select(id_col, "result.*")
