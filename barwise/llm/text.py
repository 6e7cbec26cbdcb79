"""Splitting text into words, in Python tasks and in DataFrame columns.

Two rules are used. ``spaced_words`` cuts at ASCII white space and keeps
punctuation; ``plain_words`` keeps runs of ASCII letters, digits and non-ASCII
characters. Both lower-case the letters A to Z and no others, so every character
keeps its length in bytes.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEPT = set(string.ascii_lowercase.encode() + string.digits.encode()) | set(range(128, 256))
_PLAIN = bytes(b if b in _KEPT else 32 for b in bytes(range(256)).lower())
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def utf8(text: str | None) -> bytes:
    """The text's bytes; a missing text has none."""
    return text.encode("utf-8", "surrogatepass") if text else b""


def spaced_words(text: str | None) -> list[bytes]:
    """Lower-cased words between ASCII white space."""
    return utf8(text).lower().split()


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and non-ASCII characters."""
    return utf8(text).translate(_PLAIN).split()


def plain_words_column(text: Column) -> Column:
    """``plain_words`` as an array column; a null text gives an empty array."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def plain_word_count(text: Column) -> Column:
    """How many ``plain_words`` a text has; case does not matter for that."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS.replace(r"\x3A-\x60", r"\x3A-\x40\x5B-\x60")), ""))


def text_hash_column(text: Column) -> Column:
    """A 64-bit hash that tells null, empty and other texts apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")), text.isNull())


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is worked out once, however often it is used.

    A column of an earlier select would not do: the optimiser may move it into a
    lambda, which then works it out again for every element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
