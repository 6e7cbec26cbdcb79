"""Substring dedup by content-defined chunking.

A gear hash rolls over each text's bytes and cuts it where the last few bytes hash
to a given pattern, so an insertion moves no cut beyond its own chunk. Chunks are
compared by a 128-bit digest; of equal ones, one stays and the others are removed.

Tasks find the first place of each digest among their own documents, and Spark gathers
these. No task thus receives all places of a chunk, however common it is. Digests with
more than one place go to sorted files of the shared folder, where a last pass over the
documents looks up which chunks have an earlier place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.buckets import exchange
from barwise.llm.hash_tables import ArrayFolder, bucket_bits, first_bits, new_folder, packed, places, unpacked
from barwise.llm.text import text_hash_column, utf8
from barwise.session import ship_package

# Chunk lengths in bytes. Two chunks of the greatest length fit into a passage of fifty words.
MIN_CHUNK = 40
MAX_CHUNK = 140
CUT_ONE_IN = 24
GEAR = np.random.default_rng(0).integers(0, 1 << 16, 256, dtype=np.uint16)
BATCH = 2000
FLUSH_CHUNKS = 1_000_000


def cuts(data: bytes) -> list[int]:
    """Where each chunk of the data ends; never inside a character."""
    if not data:
        return []
    values = np.frombuffer(data, dtype=np.uint8)
    rolled = GEAR[values]
    for width in (1, 2, 4, 8):  # each step doubles how many bytes a hash covers
        older = rolled[:-width] << np.uint16(width)
        rolled = rolled.copy()
        rolled[width:] += older
    wanted = rolled < (1 << 16) // CUT_ONE_IN
    inner = (values & 0xC0) != 0x80
    wanted[:-1] &= inner[1:]
    ends, last = [], 0
    for at in [*(np.flatnonzero(wanted) + 1).tolist(), len(data)]:
        while at - last > MAX_CHUNK:
            last += MAX_CHUNK
            while not inner[last]:
                last -= 1
            ends.append(last)
        if at - last >= MIN_CHUNK:
            last = at
            ends.append(last)
    if last < len(data):
        ends.append(len(data))
    return ends


def spans(data: bytes) -> list[tuple[int, int]]:
    """(start, end) of each chunk."""
    ends = cuts(data)
    return list(zip([0, *ends[:-1]], ends, strict=True)) if ends else []


def chunk_places(keys: list[int], texts: list[str | None]) -> list[np.ndarray]:
    """(two halves of the digest, key of the document, number there) of all chunks.

    Chunks shorter than the least length, which only end a text, are left out.
    """
    digests, owners, numbers = [], [], []
    for key, text in zip(keys, texts, strict=True):
        data = utf8(text)
        own = [(n, xxhash.xxh3_128_digest(data[a:b])) for n, (a, b) in enumerate(spans(data)) if b - a >= MIN_CHUNK]
        digests += [digest for _, digest in own]
        numbers += [n for n, _ in own]
        owners += [key] * len(own)
    low, high = np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 2).T
    return [low, high, np.array(owners, dtype=np.int64).view(np.uint64), np.array(numbers, dtype=np.uint64)]


def first_places(low: np.ndarray, high: np.ndarray, keys: np.ndarray, numbers: np.ndarray,
                 counts: np.ndarray) -> list[np.ndarray]:
    """The least (key, number) of each digest, and the sum of its counts; sorted by digest."""
    order = np.lexsort((numbers, keys, high, low))
    low, high = low[order], high[order]
    starts = np.flatnonzero(np.concatenate([[True], (low[1:] != low[:-1]) | (high[1:] != high[:-1])])[:len(low)])
    totals = np.add.reduceat(counts[order], starts) if len(low) else counts
    return [low[starts], high[starts], keys[order][starts], numbers[order][starts], totals]


def repeated_chunks(keyed: DataFrame) -> tuple[ArrayFolder, int]:
    """Files with the digest and first place of each repeated chunk of (key, text), and how many bits name a file."""
    bits, folder = bucket_bits(keyed.sparkSession), new_folder(keyed.sparkSession, "repeated-chunks")

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def merged(waiting: list[list[np.ndarray]]) -> pd.DataFrame:
            found = first_places(*(np.concatenate(column) for column in zip(*waiting, strict=True)))
            return packed(first_bits(found[0], bits), found)

        waiting, held = [], 0
        for batch in batches:
            for low in range(0, len(batch), BATCH):
                own = chunk_places(*(list(batch[name][low:low + BATCH]) for name in ("key", "text")))
                waiting.append([*own, np.ones(len(own[0]), dtype=np.uint64)])
                held += len(own[0])
                if held >= FLUSH_CHUNKS:
                    yield merged(waiting)
                    waiting, held = [], 0
        if held:
            yield merged(waiting)

    def keep(group: pd.DataFrame) -> pd.DataFrame:
        *found, counts = first_places(*(column.view(np.uint64) for column in unpacked(group, 5)))
        folder.write_counts("chunks", int(group["bucket"].iloc[0]), [column[counts > 1] for column in found])
        return pd.DataFrame({"n": [int(np.count_nonzero(counts > 1))]})

    exchange(keyed, emit, "bucket int, packed binary", keep, "n long").agg(F.sum("n")).first()
    return folder, bits


def have_earlier_place(folder: ArrayFolder, bits: int, found: list[np.ndarray]) -> np.ndarray:
    """Which chunks, as ``chunk_places`` gives them, stand in an earlier place too."""
    order = np.argsort(found[0])
    low, high, keys, numbers = (column[order] for column in found)
    gone = np.zeros(len(low), dtype=bool)

    def find(bucket: int, part: slice) -> None:
        names, others, first_keys, first_numbers = folder.read_counts("chunks", bucket, 4)
        at, there = places(names, low[part])
        at = at[there]
        own = np.flatnonzero(there) + part.start
        # rows that repeat both id and text share their key, and stand for one document
        gone[order[own]] = (others[at] == high[own]) & ((first_keys[at] != keys[own]) | (first_numbers[at] != numbers[own]))

    folder.look_up(first_bits(low, bits), find)
    return gone


def remove_repeated_chunks(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents without the chunks that another place already holds.

    Returns (id, ``text`` as kept, ``n_bytes`` before, ``n_removed`` bytes,
    ``n_chunks``, ``n_removed_chunks``), one row per input row. A null text stays
    null and has no chunks. Rows equal in id and text are treated alike.
    """
    ship_package(docs.sparkSession)
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "key", F.xxhash64(F.col("id").cast("string"), text_hash_column(F.col("text"))))
    folder, bits = repeated_chunks(keyed.select("key", "text"))

    @F.pandas_udf("text string, n_bytes long, n_removed long, n_chunks long, n_removed_chunks long")
    def without(all_keys: pd.Series, all_texts: pd.Series) -> pd.DataFrame:
        rows = []
        for low in range(0, len(all_texts), BATCH):
            texts = list(all_texts[low:low + BATCH])
            found = chunk_places(list(all_keys[low:low + BATCH]), texts)
            gone = have_earlier_place(folder, bits, found)
            at = 0
            for text in texts:
                data = utf8(text)
                own = spans(data)
                n = sum(b - a >= MIN_CHUNK for a, b in own)
                dropped = set(found[3][at:at + n][gone[at:at + n]].tolist())
                at += n
                kept = b"".join(data[a:b] for i, (a, b) in enumerate(own) if i not in dropped)
                rows.append((kept.decode() if dropped else text, len(data), len(data) - len(kept), len(own), len(dropped)))
        return pd.DataFrame(rows, columns=["text", "n_bytes", "n_removed", "n_chunks", "n_removed_chunks"])

    return keyed.select(F.col("id").alias(id_col), without("key", "text").alias("kept")).select(id_col, "kept.*")
