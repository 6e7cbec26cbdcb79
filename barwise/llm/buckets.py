"""Shuffling large sets of numbers between Python tasks.

A row per number would cost far more than the number itself. Tasks therefore sort
their numbers into buckets by a hash and emit one row per bucket, whose binary
columns hold arrays. Spark groups the rows by bucket, and a function sees all
numbers that fall into it. Buckets follow the session's shuffle partitions, so
a larger input has more of them, and they stay small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

BUCKETS_PER_PARTITION = 4
MIX = np.uint64(0x9E3779B97F4A7C15)


def bucket_count(spark: SparkSession) -> int:
    """How many buckets to deal numbers into."""
    return BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def mixed(keys: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit keys with every bit spread over the whole number."""
    keys = (keys ^ (keys >> np.uint64(32))) * MIX
    return keys ^ (keys >> np.uint64(29))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each unsigned 64-bit key, by its hash."""
    return (mixed(keys) % np.uint64(buckets)).astype(np.int32)


def deal(at: np.ndarray, arrays: dict[str, np.ndarray]) -> pd.DataFrame:
    """One row per bucket in ``at``, with its part of each array as bytes."""
    order = np.argsort(at, kind="stable")
    at = at[order]
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    stops = np.append(starts[1:], len(at))[:len(starts)]
    columns: dict[str, object] = {"bucket": at[starts]}
    for name, values in arrays.items():
        values, size = values[order], values.dtype.itemsize
        raw = values.tobytes()
        columns[name] = [raw[a * size:b * size] for a, b in zip(starts, stops, strict=True)]
    return pd.DataFrame(columns)


def gathered(group: pd.DataFrame, name: str, dtype: str) -> np.ndarray:
    """All numbers of a binary column, in row order."""
    return np.frombuffer(b"".join(group[name]), dtype=dtype)


def exchange(source: DataFrame, emit: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
             emitted: str, reduce: Callable[[pd.DataFrame], pd.DataFrame], reduced: str) -> DataFrame:
    """Run ``emit`` over the source's batches and ``reduce`` over each bucket of what it deals out."""
    return source.mapInPandas(emit, emitted).groupBy("bucket").applyInPandas(reduce, reduced)
