"""Language-model scoring: an interpolated modified Kneser-Ney trigram model.

Spark counts words, then runs of three words. From these it counts how many different
words stand before each pair, and from the pairs what stands before and after each word.
Every bucket of each count becomes a sorted array of hashes in a file of the shared
folder. Workers map these files into memory and look up only the entries that a text
needs, so a model may be larger than a worker's memory.

Words are numbered by their place among all sorted word hashes. Pairs and triples are
stored as 32 bits of their hash within a bucket, which the first bits of a pair's hash
name; a triple lies in the bucket of its first two words. An unseen triple is thus taken
for a seen one about once in 2 ** 32 / (entries of a bucket) times.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.buckets import exchange, mixed
from barwise.llm.hash_tables import (
    BATCH, PARTS, ArrayFolder, bucket_bits, first_bits, flushes, joined, new_folder, packed, places, split, summed,
    text_batches, unpacked)
from barwise.llm.text import spaced_words
from barwise.session import ship_package

END = b" "  # no word holds a space
UNKNOWN = np.int64(-1)
# Every bucket sends a row to each group of buckets of the next count. A group takes as many
# buckets as make up so many tokens, so that small inputs do not end in many tiny rows.
GROUP_TOKENS = 250_000
# Triples counted at a time. Their words, numbered anew, fit into a third of 63 bits each.
FLUSH_TRIPLES = 2_000_000
LOCAL_BITS = 21
COUNTED = "bucket int, packed binary, tallies array<long>"
# How many triples, pairs and words have counts 1 to 4 each, the number of pairs, and of words with counts above 2.
NO_TALLIES = [0] * 14


def run_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of words, from that of what comes first and the number of its last word."""
    return mixed(mixed(left.astype(np.uint64)) + right.astype(np.uint64))


def discounts(n: list[int]) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many entries have counts 1 to 4.

    Too small a corpus lacks some of these; the plain discount of one half then holds.
    """
    if not all(n):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n[0] / (n[0] + 2 * n[1])
    found = [k + 1 - (k + 2) * y * n[k + 1] / n[k] for k in range(3)]
    return np.array([0, *(min(max(d, 0.05), k + 0.95) for k, d in enumerate(found))])


def tally(counts: np.ndarray) -> list[int]:
    """How many entries have counts 1 to 4."""
    return [int(np.count_nonzero(counts == k)) for k in range(1, 5)]


def with_tallies(rows: pd.DataFrame, first: list[int] = NO_TALLIES) -> pd.DataFrame:
    """Let the first row carry the tallies, so that they are summed as the rows are shuffled on."""
    return rows.assign(tallies=[first, *[NO_TALLIES] * (len(rows) - 1)])


def tallied(group: pd.DataFrame, slot: int, own: list[int]) -> list[int]:
    """What a group's rows carry, and what the group adds from a slot on."""
    sums = np.sum(np.stack(group["tallies"]), axis=0)
    sums[slot:slot + len(own)] += own
    return sums.tolist()


def kinds(counts: np.ndarray) -> np.ndarray:
    """A row each for the counts of 1, of 2 and above, with ones where they stand."""
    return np.stack([counts == 1, counts == 2, counts > 2]).astype(np.int64)


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes of distinct tokens, all texts as numbers among them, where their tokens stand, tokens of each text).

    Two end tokens come before each text; they are not among its tokens.
    """
    numbers: dict[bytes, int] = {END: 0}
    every, lengths = [], []
    for text in texts:
        own = [numbers.setdefault(w, len(numbers)) for w in spaced_words(text)]
        every += (0, 0, *own, 0)
        lengths.append(len(own) + 1)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in numbers], dtype=np.uint64)
    sizes = np.array(lengths, dtype=np.int64)
    at = np.arange(sizes.sum()) + 2 * np.repeat(np.arange(1, len(sizes) + 1), sizes)
    return hashes, np.array(every, dtype=np.int64), at, sizes


def counted_triples(every: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(three rows of word numbers, counts) of the triples that end at the given places, some millions at a time."""
    for low in range(0, len(at), FLUSH_TRIPLES):
        ends = at[low:low + FLUSH_TRIPLES]
        words, local = np.unique(every[ends[0] - 2:ends[-1] + 1], return_inverse=True)
        ends = ends - ends[0] + 2
        keys = local[ends - 2] << 2 * LOCAL_BITS | local[ends - 1] << LOCAL_BITS | local[ends]
        keys, counts = np.unique(keys, return_counts=True)
        yield words[np.stack([keys >> 2 * LOCAL_BITS, keys >> LOCAL_BITS, keys]) & ((1 << LOCAL_BITS) - 1)], counts


@dataclass
class TrigramModel:
    """The counts of a corpus in a shared folder, and what a score needs besides."""

    folder: ArrayFolder
    bits: int
    offsets: np.ndarray  # number of the first word of each bucket
    n_tokens: int
    n_pairs: int = 0
    # what to take off the counts of words, pairs and triples
    discounts: np.ndarray = field(default_factory=lambda: np.zeros((3, 4)))
    rest: float = 1.0  # what discounts leave to words never seen

    @property
    def n_words(self) -> int:
        return int(self.offsets[-1])

    def word_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, or UNKNOWN."""
        order = np.argsort(hashes)
        wanted, found = hashes[order], np.full(len(hashes), UNKNOWN)

        def find(bucket: int, part: slice) -> None:
            at, there = places(self.folder.read("words", bucket, "<u8"), wanted[part])
            found[part] = np.where(there, at + self.offsets[bucket], UNKNOWN)

        self.folder.look_up(first_bits(wanted, self.bits), find)
        numbers = np.empty_like(found)
        numbers[order] = found
        return numbers

    def word_values(self, numbers: np.ndarray) -> np.ndarray:
        """Rows for each word's count, the words before it, and the sum and kinds of the counts of pairs it begins."""
        values = np.zeros((6, len(numbers)), dtype=np.int64)
        known = np.flatnonzero(numbers >= 0)
        known = known[np.argsort(numbers[known])]

        def read(bucket: int, part: slice) -> None:
            own, at = known[part], numbers[known[part]] - self.offsets[bucket]
            for k, column in enumerate([*self.folder.read_counts("counts", bucket, 1),
                                        *self.folder.read_counts("neighbours", bucket, 5)]):
                values[k, own] = column[at]

        self.folder.look_up(np.searchsorted(self.offsets, numbers[known], side="right") - 1, read)
        return values

    def pair_places(self, names: np.ndarray) -> np.ndarray:
        """The bucket of each pair, followed by 32 bits for its place there."""
        return names >> np.uint64(32 - self.bits)

    def triple_places(self, pairs: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The bucket of each triple's first pair, followed by 32 bits for the triple's place there."""
        bucket = first_bits(pairs, self.bits).astype(np.uint64)
        return bucket << np.uint64(32) | run_names(pairs, last) >> np.uint64(32)

    def write_runs(self, name: str, bucket: int, at: np.ndarray, counts: np.ndarray) -> None:
        """Keep the counts of a bucket's pairs or triples; those that stand once need no number."""
        inner = at.astype("<u4")
        self.folder.write(f"{name}-once", bucket, np.sort(inner[counts == 1]))
        often = np.flatnonzero(counts > 1)
        often = often[np.argsort(inner[often])]
        self.folder.write_counts(f"{name}-often", bucket, [inner[often], counts[often]])

    def run_counts(self, name: str, at: np.ndarray) -> np.ndarray:
        """The count of each pair or triple, from its place."""
        order, counts = np.argsort(at), np.zeros(len(at), dtype=np.int64)
        wanted = at[order]
        inner = wanted.astype("<u4")

        def read(bucket: int, part: slice) -> None:
            _, found = places(self.folder.read(f"{name}-once", bucket, "<u4"), inner[part])
            names, often = self.folder.read_counts(f"{name}-often", bucket, 2)
            where, there = places(names, inner[part])
            found = found.astype(np.int64)
            found[there] = often[where[there]]
            counts[order[part]] = found

        self.folder.look_up((wanted >> np.uint64(32)).astype(np.int64), read)
        return counts

    def followers(self, at: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Rows for the sum and the kinds of the counts of triples that each pair begins.

        Pairs that begin a single triple, which stands once, are not kept; being seen tells of them.
        """
        values = np.zeros((4, len(at)), dtype=np.int64)
        values[:2] = seen
        order = np.argsort(at)
        wanted = at[order]
        inner = wanted.astype("<u4")

        def read(bucket: int, part: slice) -> None:
            names, *columns = self.folder.read_counts("followers", bucket, 5)
            where, there = places(names, inner[part])
            own, where = order[part][there], where[there]
            for k, column in enumerate(columns):
                values[k, own] = column[where]

        self.folder.look_up((wanted >> np.uint64(32)).astype(np.int64), read)
        return values

    def score(self, texts: list[str | None]) -> pd.DataFrame:
        """Token counts, the smoothed word-frequency score and the model's score of each text."""
        hashes, every, at, lengths = tokens(texts)
        numbers = self.word_numbers(hashes)
        count, before, total, *begun = self.word_values(numbers)
        of_words, of_pairs, of_triples = self.discounts
        base = np.log10((count + 1) / (self.n_tokens + self.n_words + 1))
        word_chance = (before - of_words[np.minimum(before, 3)]) / max(self.n_pairs, 1) + self.rest / (self.n_words + 1)

        def mixture(counts: np.ndarray, taken: np.ndarray, spared: np.ndarray, totals: np.ndarray,
                    shorter: np.ndarray) -> np.ndarray:
            """The chance after a context, or after a shorter one where it was never seen."""
            own = (counts - taken[np.minimum(counts, 3)] + spared * shorter) / np.maximum(totals, 1)
            return np.where(totals > 0, own, shorter)

        # the pair numbered pair[i] stands at i and i + 1
        keys, pair = np.unique(every[:-1] << np.int64(32) | every[1:], return_inverse=True)
        left, right = keys >> np.int64(32), keys & np.int64(0xFFFFFFFF)
        names = run_names(numbers[left], numbers[right])
        pair_at = self.pair_places(names)
        counts = self.run_counts("pairs", pair_at)
        pair_chance = mixture(counts, of_pairs, (of_pairs[1:] @ np.stack(begun))[left], total[left], word_chance[right])
        total, *begun = self.followers(pair_at, counts > 0)
        context = pair[at - 2]
        triples = self.run_counts("triples", self.triple_places(names[context], numbers[every[at]]))
        chance = mixture(triples, of_triples, (of_triples[1:] @ np.stack(begun))[context], total[context], pair_chance[pair[at - 1]])
        starts = np.cumsum(lengths) - lengths
        return pd.DataFrame({
            "n_tokens": lengths, "n_known": np.add.reduceat((count > 0).astype(np.int64)[every[at]], starts),
            "train_tokens": self.n_tokens, "base_score": np.add.reduceat(base[every[at]], starts),
            "score": np.add.reduceat(np.log10(chance), starts)})


def train(docs: DataFrame, text_col: str = "text") -> TrigramModel:
    """Count the words, pairs and triples of all documents; each ends with an end token."""
    spark = docs.sparkSession
    ship_package(spark)
    bits, folder = bucket_bits(spark), new_folder(spark, "language-model")
    texts = docs.select(F.col(text_col).cast("string").alias("text"))

    def emit_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def keys(own: list[str | None]) -> np.ndarray:
            hashes, every, at, _ = tokens(own)
            return hashes[every[at]]

        for words, counts in flushes(batches, keys):
            yield split(first_bits(words, bits), words, counts)

    def keep_words(group: pd.DataFrame) -> pd.DataFrame:
        bucket = int(group["bucket"].iloc[0])
        words, counts = joined(group, "<u8")
        folder.write("words", bucket, words)
        folder.write_counts("counts", bucket, [counts])
        return pd.DataFrame({"bucket": [bucket], "n": [len(words)], "total": [int(counts.sum())]})

    # one row per bucket comes to the driver
    sizes = exchange(texts, emit_words, PARTS, keep_words, "bucket int, n long, total long").toPandas()
    per_bucket = np.zeros(1 << bits, dtype=np.int64)
    per_bucket[sizes["bucket"]] = sizes["n"]
    model = TrigramModel(folder, bits, np.concatenate([[0], np.cumsum(per_bucket)]), int(sizes["total"].sum()))
    if not model.n_tokens:
        return model
    group_bits = max(bits - (model.n_tokens // GROUP_TOKENS).bit_length(), 0)
    end = model.word_numbers(np.array([xxhash.xxh64_intdigest(END)], dtype=np.uint64))[0]

    def emit_triples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def counted(waiting: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pd.DataFrame]:
            shifts = np.cumsum([0, *(len(every) for every, _ in waiting)])
            every = np.concatenate([every for every, _ in waiting])
            at = np.concatenate([at + shift for (_, at), shift in zip(waiting, shifts, strict=False)])
            for triples, counts in counted_triples(every, at):
                buckets = first_bits(run_names(triples[0], triples[1]), bits)
                yield with_tallies(packed(buckets, [*triples, counts]))

        waiting, held = [], 0
        for batch in text_batches(batches):
            hashes, every, at, _ = tokens(list(batch["text"]))
            if held and held + len(at) > FLUSH_TRIPLES:
                yield from counted(waiting)
                waiting, held = [], 0
            waiting.append((model.word_numbers(hashes)[every], at))
            held += len(at)
        if held:
            yield from counted(waiting)

    def keep_triples(group: pd.DataFrame) -> pd.DataFrame:
        bucket = int(group["bucket"].iloc[0])
        first, second, third, counts = unpacked(group, 4)
        pairs = run_names(first, second)
        at = model.triple_places(pairs, third)
        # by pair, then by triple
        keys = model.pair_places(pairs) << np.uint64(32) | at & np.uint64(0xFFFFFFFF)
        keys, (counts,), where = summed(keys, [counts])
        model.write_runs("triples", bucket, at[where], counts)
        contexts, (total, *begun), of_pair = summed(keys >> np.uint64(32), [counts, *kinds(counts)])
        second, third = second[where], third[where]
        # texts begin after two end tokens, a pair that no text needs to hold
        kept = (total > 1) | (second[of_pair] == end)
        folder.write_counts("followers", bucket, [x[kept] for x in (contexts, total, *begun)])
        order = np.lexsort((third, second))
        second, third = second[order], third[order]
        starts = np.flatnonzero(np.concatenate([[True], (second[1:] != second[:-1]) | (third[1:] != third[:-1])]))
        columns = [second[starts], third[starts], np.diff(starts, append=len(second))]
        at = first_bits(run_names(*columns[:2]), bits - group_bits)
        return with_tallies(packed(at, columns), tallied(group, 0, tally(counts)))

    def keep_pairs(group: pd.DataFrame) -> pd.DataFrame:
        first, second, before = unpacked(group, 3)
        names, (before,), where = summed(run_names(first, second), [before])
        # names are sorted, and so are their buckets
        folder.look_up(first_bits(names, bits), lambda bucket, part: model.write_runs(
            "pairs", bucket, model.pair_places(names[part]), before[part]))
        nothing = np.zeros((4, len(names)), dtype=np.int64)
        values = np.concatenate([np.stack([nothing[0], before, *kinds(before)]),
                                 np.concatenate([nothing[:1] + 1, nothing])], axis=1)
        words, values, _ = summed(np.concatenate([first[where], second[where]]), list(values))
        at = (np.searchsorted(model.offsets, words, side="right") - 1) >> group_bits
        return with_tallies(packed(at.astype(np.int32), [words, *values]), tallied(group, 4, tally(before)))

    def keep_neighbours(group: pd.DataFrame) -> pd.DataFrame:
        first = int(group["bucket"].iloc[0]) << group_bits
        offsets = model.offsets[first:first + (1 << group_bits) + 1]
        words, *values = unpacked(group, 6)
        words, values, _ = summed(words, values)
        table = np.zeros((5, offsets[-1] - offsets[0]), dtype=np.int64)
        table[:, words - offsets[0]] = values
        for k, (low, high) in enumerate(zip(offsets[:-1] - offsets[0], offsets[1:] - offsets[0], strict=True)):
            folder.write_counts("neighbours", first + k, list(table[:, low:high]))
        before = table[0]
        own = [*tally(before), int(before.sum()), int(np.count_nonzero(before > 2))]
        return pd.DataFrame({"tallies": [tallied(group, 8, own)]})

    triples = exchange(texts, emit_triples, COUNTED, keep_triples, COUNTED)
    pairs = triples.groupBy("bucket").applyInPandas(keep_pairs, COUNTED)
    # one row per group of word buckets comes to the driver
    rows = pairs.groupBy("bucket").applyInPandas(keep_neighbours, "tallies array<long>").collect()
    sums = np.sum([row["tallies"] for row in rows], axis=0).tolist()
    model.discounts = np.stack([discounts(sums[8:12]), discounts(sums[4:8]), discounts(sums[:4])])
    model.n_pairs = sums[12]
    model.rest = float(np.dot(model.discounts[0, 1:], [sums[8], sums[9], sums[13]])) / model.n_pairs
    return model


def score_texts(docs: DataFrame, model: BigramModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all documents, each followed by an end token.

    Returns (id, ``n_tokens``, ``n_known`` tokens that the model has seen,
    ``train_tokens``, ``base_score`` and ``score``, sums of log10 chances), one row
    per input row. An empty or null text is the end token alone. A model of no
    documents finds all tokens equally likely.
    """
    @F.pandas_udf("n_tokens long, n_known long, train_tokens long, base_score double, score double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [model.score(list(batch[low:low + BATCH])) for low in range(0, len(batch), BATCH)]
            yield pd.concat(parts) if parts else model.score([])

    scored = docs.select(F.col(id_col), score(F.col(text_col).cast("string")).alias("scores"))
    return scored.select(id_col, "scores.*")
