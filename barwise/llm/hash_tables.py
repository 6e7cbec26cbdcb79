"""Sets and counts of hashes, kept as sorted arrays in files of the shared folder.

Tasks count hashes over their own rows, Spark gathers the counts by the first bits of
each hash, and every such bucket becomes a sorted array in a file. Workers map the
files into memory and look up what they need. No table thus has to fit into one
worker's memory, nor pass through the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import SparkSession

from barwise.llm.buckets import bucket_count, deal, gathered
from barwise.session import table_root

FLUSH_HASHES = 3_000_000
BATCH = 1000
PARTS = "bucket int, once binary, often binary, counts binary"


def bucket_bits(spark: SparkSession) -> int:
    """How many first bits name the buckets of a session."""
    return (bucket_count(spark) - 1).bit_length()


def first_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The bucket that the first bits of each hash name."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int32) if bits else np.zeros(len(hashes), np.int32)


def totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


@dataclass
class ArrayFolder:
    """Arrays in files of a shared folder, one for each name and bucket."""

    uri: str
    opened: dict[tuple[str, int], np.ndarray] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {"uri": self.uri, "opened": {}}

    def write(self, name: str, bucket: int, values: np.ndarray) -> None:
        """Write through a file of its own, so that a task that runs again does no harm."""
        system, folder = fs.FileSystem.from_uri(self.uri)
        system.create_dir(folder)
        part = f"{folder}/.{name}-{bucket}-{uuid.uuid4().hex}"
        with system.open_output_stream(part) as out:
            out.write(values.tobytes())
        system.move(part, f"{folder}/{name}-{bucket}")

    def read(self, name: str, bucket: int, dtype: str) -> np.ndarray:
        """The array, mapped into memory where the folder is mounted; a missing one is empty."""
        if (name, bucket) not in self.opened:
            system, folder = fs.FileSystem.from_uri(self.uri)
            info = system.get_file_info(f"{folder}/{name}-{bucket}")
            if info.type == fs.FileType.NotFound or not info.size:
                values = np.zeros(0, dtype=dtype)
            elif isinstance(system, fs.LocalFileSystem):
                values = np.memmap(info.path, dtype=dtype, mode="r")
            else:
                with system.open_input_file(info.path) as source:
                    values = np.frombuffer(source.read(), dtype=dtype)
            self.opened[name, bucket] = values
        return self.opened[name, bucket]

    def write_counts(self, name: str, bucket: int, columns: list[np.ndarray]) -> None:
        """Write columns of equal length, each in as few bytes a number as its largest one needs."""
        widths = [np.min_scalar_type(int(x.max(initial=0))).itemsize for x in columns]
        parts = [np.array([len(columns[0]), *widths], dtype="<u8").tobytes()]
        for values, width in zip(columns, widths, strict=True):
            parts += [values.astype(f"<u{width}").tobytes(), b"\0" * (-len(values) * width % 8)]
        self.write(name, bucket, np.frombuffer(b"".join(parts), dtype="u1"))

    def read_counts(self, name: str, bucket: int, n_columns: int) -> list[np.ndarray]:
        """The columns that ``write_counts`` wrote; those of a missing file are empty."""
        raw = self.read(name, bucket, "u1")
        if not len(raw):
            return [np.zeros(0, dtype="<u8")] * n_columns
        at, columns = 8 * (n_columns + 1), []
        n, *widths = np.asarray(raw[:at]).view("<u8").tolist()
        for width in widths:
            columns.append(np.asarray(raw[at:at + n * width]).view(f"<u{width}"))
            at += n * width + -n * width % 8
        return columns

    def look_up(self, buckets: np.ndarray, function: Callable[[int, slice], None]) -> None:
        """Call ``function`` with each bucket and where it stands in the sorted ``buckets``."""
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(buckets)], strict=False):
            function(int(buckets[a]), slice(a, b))


def new_folder(spark: SparkSession, name: str) -> ArrayFolder:
    """A fresh folder under the one that all executors share."""
    root = table_root(spark)
    return ArrayFolder(f"{root if ':' in root else f'file://{root}'}/{name}-{uuid.uuid4().hex}")


def places(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sorted wanted values stand in a sorted table, and which are there."""
    if not len(table):
        return np.zeros(len(wanted), int), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


def text_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in parts small enough to hold as words."""
    for batch in batches:
        for low in range(0, len(batch), BATCH):
            yield batch.iloc[low:low + BATCH]


def flushes(batches: Iterator[pd.DataFrame],
             keys: Callable[[list[str | None]], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(distinct keys, counts) of some millions of hashes at a time."""
    waiting, held = [], 0
    for batch in text_batches(batches):
        waiting.append(np.unique(keys(list(batch["text"])), return_counts=True))
        held += len(waiting[-1][0])
        if held >= FLUSH_HASHES:
            yield totals(*map(np.concatenate, zip(*waiting, strict=True)))
            waiting, held = [], 0
    if waiting:
        yield totals(*map(np.concatenate, zip(*waiting, strict=True)))


def split(at: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """Deal keys out; counts are sent only for those above one."""
    once = deal(at[counts == 1], {"once": keys[counts == 1]})
    often = deal(at[counts > 1], {"often": keys[counts > 1], "counts": counts[counts > 1].astype("<u4")})
    return once.merge(often, on="bucket", how="outer").map(lambda x: b"" if x is None or x != x else x)


def joined(group: pd.DataFrame, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """What ``split`` dealt to a bucket, summed."""
    once, often = gathered(group, "once", dtype), gathered(group, "often", dtype)
    counts = gathered(group, "counts", "<u4").astype(np.int64)
    return totals(np.concatenate([once, often]), np.concatenate([np.ones(len(once), np.int64), counts]))


def packed(at: np.ndarray, columns: list[np.ndarray]) -> pd.DataFrame:
    """Deal rows of whole numbers out, one compressed row per bucket.

    First bytes of all numbers stand together, then second ones and so on, so that
    unused bytes take no room. The first column is kept as steps, which are small where it is sorted.
    """
    order = np.argsort(at, kind="stable")
    at, table = at[order], np.stack([x.astype("<i8") for x in columns])[:, order]
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    press = zstandard.ZstdCompressor(level=1)
    parts = []
    for low, high in zip(starts, [*starts[1:], len(at)], strict=True):
        numbers = table[:, low:high].copy()
        numbers[0, 1:] -= table[0, low:high - 1]
        parts.append(press.compress(numbers.view("u1").reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes()))
    return pd.DataFrame({"bucket": at[starts], "packed": parts})


def unpacked(group: pd.DataFrame, n_columns: int) -> list[np.ndarray]:
    """The columns that ``packed`` dealt to a bucket."""
    press = zstandard.ZstdDecompressor()
    parts = []
    for raw in group["packed"]:
        planes = np.frombuffer(press.decompress(raw), dtype="u1").reshape(n_columns, 8, -1)
        numbers = planes.transpose(0, 2, 1).copy().view("<i8").reshape(n_columns, -1)
        numbers[0] = np.cumsum(numbers[0])
        parts.append(numbers)
    return list(np.concatenate(parts, axis=1))


def summed(keys: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Sorted distinct keys, the sums of each one's rows, and where one of its rows stands."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], [np.add.reduceat(x[order], starts) for x in columns], order[starts]
