"""Quality rules: compression bands.

Repetitive text compresses far better than prose, and encoded or random text far
worse. Each text is compressed with zstandard as a whole and in fixed chunks. The
share of bytes left must lie inside a band that depends on the length, since
short inputs compress less well. The chunks find bad passages that a long,
otherwise ordinary text would hide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise.llm.text import utf8

# (bytes up to which the band holds, least share left, greatest share left); prose
# of several languages lies inside with room to spare
BANDS = (
    (256, 0.50, 0.95),
    (512, 0.47, 0.85),
    (1024, 0.47, 0.80),
    (2048, 0.455, 0.75),
    (4096, 0.435, 0.70),
    (8192, 0.415, 0.68),
    (32768, 0.385, 0.65),
    (float("inf"), 0.35, 0.65),
)
CHUNK_BYTES = 4096
# Of 6085 long clean texts, the worst had one chunk in 25 outside the band.
BAD_CHUNK_SHARE = 0.05
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, ratio double, bad_chunks long, n_chunks long, kept boolean")


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """How many words lie in a window of ``width`` words that the text holds twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    windows = ids[:n]
    for k in range(1, width):
        _, windows = np.unique(windows * len(numbers) + ids[k:k + n], return_inverse=True)
    often = np.flatnonzero(np.bincount(windows)[windows] > 1)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, often, 1)
    np.add.at(edges, often + width, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def band(n_bytes: int, bands: tuple = BANDS) -> tuple[float, float]:
    """The least and greatest share of bytes that compression may leave."""
    return next((low, high) for most, low, high in bands if n_bytes <= most)


def in_band(data: bytes, packer: zstandard.ZstdCompressor, bands: tuple) -> tuple[bool, float]:
    ratio = len(packer.compress(data)) / len(data)
    low, high = band(len(data), bands)
    return low <= ratio <= high, ratio


def judge(text: str | None, packer: zstandard.ZstdCompressor, bands: tuple = BANDS,
          chunk_bytes: int = CHUNK_BYTES) -> tuple:
    """One row of SCHEMA for a text; a text without words fails the base rules."""
    data = utf8(text)
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeats = repeated_window_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
    good, ratio, bad, chunks = True, None, 0, 0
    if data:
        good, ratio = in_band(data, packer, bands)
        # a short last chunk joins the one before, so that every chunk is full
        starts = range(0, max(len(data) - chunk_bytes + 1, 1), chunk_bytes)
        for start in starts:
            end = len(data) if start == starts[-1] else start + chunk_bytes
            chunks += 1
            bad += not in_band(data[start:end], packer, bands)[0]
        good = good and bad < max(1, BAD_CHUNK_SHARE * chunks)
    spaces = len(data) - len(data.translate(None, SPACES))
    return (len(words), len(text or "") - spaces, len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeats, failed, ratio, bad, chunks, good and not failed)


def quality_column(text: Column, bands: tuple = BANDS, chunk_bytes: int = CHUNK_BYTES) -> Column:
    """A struct of counts, ratios and the verdict ``kept`` for each text.

    A null or empty text has counts of zero, a null ratio, and is not kept.
    """
    names = [field.split()[0] for field in SCHEMA.split(", ")]

    @F.pandas_udf(SCHEMA)
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        packer = zstandard.ZstdCompressor(level=3)
        for texts in batches:
            yield pd.DataFrame([judge(t, packer, bands, chunk_bytes) for t in texts], columns=names)

    return rate(text)
