"""Packing: bounded-space online packing of token sequences.

Each partition keeps a fixed number of open windows. A document's tokens go where
they leave the least room. When they fit nowhere, the fullest window is closed
and a new one opened; room worth filling takes the head of the document first.
Windows still open at a partition's end are merged across partitions.

Tokenizing dominates the cost, so words are tokenized once per worker and
remembered in a bounded table.
"""

from __future__ import annotations

import json
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.session import ship_package, write_table

WINDOW = 2048
OPEN_WINDOWS = 16
MIN_PIECE = 32
END_ID = 1
KNOWN_WORDS = 1_200_000
MERGED_PARTITIONS = 64
BATCH = 500


class WordTokenizer:
    """Token ids of whole texts, for byte-level word-piece tokenizers that never join across spaces.

    A word is tokenized when it first comes and then remembered. Words of Latin letters need
    no Unicode normalisation: the file's own split pattern and merges give their
    ids. Other words go through the whole tokenizer, with a separator between them whose
    single id cuts the result. The tokenizer's special tokens are cut out of the texts first.
    When too many words are known, those that have not come for long are forgotten.
    """

    SEPARATOR = ";"
    LATIN_END = "\u0250"

    def __init__(self, path: str, known_words: int = KNOWN_WORDS):
        from tokenizers import Tokenizer, models, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        self.cut = model["vocab"][self.SEPARATOR + suffix]
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.merges = Tokenizer(models.BPE(
            vocab=model["vocab"], merges=[tuple(m) if isinstance(m, list) else tuple(m.split(" "))
                                          for m in model["merges"]],
            end_of_word_suffix=suffix, cache_capacity=0))
        self.merges.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.ends = np.zeros(max(model["vocab"].values()) + 1, dtype=bool)
        self.ends[[i for token, i in model["vocab"].items() if token.endswith(suffix)]] = True
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in printable]
        self.letters = {b: 256 + n for n, b in enumerate(others) if b != 32}
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.always = {"": b""} | {token: i.to_bytes(4, "little") for token, i in special.items()}
        self.known, self.older, self.limit = dict(self.always), {}, known_words // 2

    def _keep(self, words: list[str], ids: list[int], ends: np.ndarray, skip: int) -> None:
        """Remember each word's ids; ``ends`` has the index after each, ``skip`` ids lie between."""
        raw, stops = np.array(ids, dtype="<u4").tobytes(), (ends * 4).tolist()
        starts = [0, *(n + 4 * skip for n in stops[:-1])]
        self.known.update((w, raw[a:b]) for w, a, b in zip(words, starts, stops, strict=True))

    def _pieces(self, word: str) -> list[str]:
        """What a word is cut into; mostly one run of letters and one of punctuation."""
        word = word.lower()
        letters = word.rstrip(string.punctuation)
        if letters.isalpha():
            return [letters, word[len(letters):]]
        return self.pieces.findall(word)

    def _learn_latin(self, words: list[str]) -> None:
        """Learn words of Latin letters from their pieces, each of which is a word of its own."""
        split = [self._pieces(word) for word in words]
        new = list(set(chain.from_iterable(split)).difference(self.known))
        # printable ASCII characters stand for themselves
        plain = [piece for piece in new if piece.isascii() and piece.isprintable()]
        others = [piece for piece in new if not (piece.isascii() and piece.isprintable())]
        for pieces, text in ((plain, " ".join(plain)),
                             (others, " ".join(others).encode().decode("latin-1").translate(self.letters))):
            if pieces:
                ids = self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids
                self._keep(pieces, ids, np.flatnonzero(self.ends[ids]) + 1, 0)
        known = self.known
        for word, pieces in zip(words, split, strict=True):
            known[word] = known[pieces[0]] + known[pieces[1]] if len(pieces) == 2 else b"".join([known[p] for p in pieces])

    def _learn_any(self, words: list[str]) -> None:
        encode = self.tokenizer.encode_batch_fast
        ids = encode([f" {self.SEPARATOR} ".join(words)], add_special_tokens=False)[0].ids
        cuts = np.flatnonzero(np.array(ids) == self.cut)
        if len(cuts) == len(words) - 1:
            self._keep(words, ids, np.append(cuts, len(ids)), 1)
        else:  # a word holds the separator
            each = encode(words, add_special_tokens=False)
            self.known.update((w, np.array(e.ids, dtype="<u4").tobytes()) for w, e in zip(words, each, strict=True))

    def _learn(self, words: set[str]) -> None:
        if len(self.known) + len(words) > self.limit:
            self.known, self.older = dict(self.always), self.known
        latin, others = [], []
        for word in words:
            ids = self.older.get(word)
            if ids is not None:
                self.known[word] = ids
            else:
                (latin if word.isascii() or max(word) < self.LATIN_END else others).append(word)
        if latin:
            self._learn_latin(latin)
        if others:
            self._learn_any(others)

    def _words(self, text: str | None) -> list[str]:
        text = (text or "").replace("\n", " ")
        if self.special is None or not self.special.search(text):
            return text.split(" ")
        parts = self.special.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else part.split(" "))]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        split = [self._words(text) for text in texts]
        found = [list(map(self.known.get, words)) for words in split]
        missing = [i for i, ids in enumerate(found) if None in ids]
        new = {word for i in missing for word, ids in zip(split[i], found[i], strict=True) if ids is None}
        if new:
            self._learn(new)
            look_up = self.known.__getitem__
            for i in missing:
                found[i] = [look_up(word) if ids is None else ids for word, ids in zip(split[i], found[i], strict=True)]
        return [b"".join(ids) for ids in found]


_TOKENIZERS: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for a file, with the words it has learnt in earlier tasks."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


class OpenWindows:
    """A fixed number of partly filled windows; ``place`` cuts and places one document."""

    def __init__(self, window: int, limit: int, min_piece: int):
        self.window, self.limit, self.min_piece = window, limit, min_piece
        self.used: dict[int, int] = {}
        self.closed: list[int] = []
        self.next = 0

    def _open(self) -> int:
        self.next += 1
        self.used[self.next - 1] = 0
        return self.next - 1

    def _put(self, number: int, length: int) -> tuple[int, int]:
        offset = self.used[number]
        self.used[number] += length
        if self.used[number] == self.window:
            self._close(number)
        return number, offset

    def _close(self, number: int) -> None:
        del self.used[number]
        self.closed.append(number)

    def place(self, length: int) -> Iterator[tuple[int, int, int, int]]:
        """(start, length, window number, offset in the window) of each piece."""
        start = 0
        while start < length:
            left = length - start
            fits = [(self.window - used, n) for n, used in self.used.items() if self.window - used >= left]
            if fits:
                number, size = min(fits)[1], left
            elif left >= self.window or len(self.used) < self.limit:
                number, size = self._open(), min(left, self.window)
            else:
                number = max(self.used, key=self.used.__getitem__)
                size = self.window - self.used[number]
                if size < self.min_piece or left - size < self.min_piece:
                    self._close(number)
                    continue
            yield start, size, *self._put(number, size)
            start += size


def merge_windows(lengths: Iterable[tuple[int, int]], window: int) -> list[tuple[int, int, int]]:
    """(window id, id of the window it moves into, offset there); longest first, best fit."""
    room: dict[int, int] = {}
    moves = []
    for length, number in sorted(((n, w) for w, n in lengths), reverse=True):
        fits = [(free, w) for w, free in room.items() if free >= length]
        target = min(fits)[1] if fits else number
        free = room.get(target, window)
        moves.append((number, target, window - free))
        room[target] = free - length
    return moves


def pack(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text",
         window: int = WINDOW, open_windows: int = OPEN_WINDOWS, min_piece: int = MIN_PIECE,
         end_id: int = END_ID) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into windows of ``window`` tokens.

    Returns one row per piece: the id, ``start`` in the document's tokens,
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``ids`` (little-endian unsigned 32-bit). An empty or null text is the end
    token alone. Repeated rows and ids are packed once per row.
    """
    ship_package(docs.sparkSession)
    end = np.array([end_id], dtype="<u4").tobytes()
    columns = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids", "part", "open"]

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        tokenizer, windows = word_tokenizer(tokenizer_path), OpenWindows(window, open_windows, min_piece)
        waiting: defaultdict[int, list[tuple]] = defaultdict(list)
        for batch in batches:
            for low in range(0, len(batch), BATCH):
                docs_now = batch.iloc[low:low + BATCH]
                for key, ids in zip(docs_now["id"], tokenizer.encode(list(docs_now["text"])), strict=True):
                    ids += end
                    total = len(ids) // 4
                    for start, n, number, offset in windows.place(total):
                        waiting[number].append((key, start, n, total, (part << 32) + number, offset,
                                                ids[4 * start:4 * (start + n)], part, False))
                done = [row for number in windows.closed for row in waiting.pop(number)]
                windows.closed.clear()
                yield pd.DataFrame(done, columns=columns)
        yield pd.DataFrame([(*row[:-1], True) for rows in waiting.values() for row in rows], columns=columns)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        moves = merge_windows(zip(group["sequence_id"], group["used"], strict=True), window)
        return pd.DataFrame(moves, columns=["sequence_id", "target", "base"])

    # pandas would turn whole numbers beside a null into floats, so ids travel as strings
    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"))
    # written once: a task that ran again could otherwise see its rows in another order
    placed = write_table(source.mapInPandas(
        fill, "id string, start long, length long, doc_tokens long, sequence_id long, offset long, "
              "ids binary, part int, open boolean"), "packed")
    left = placed.filter("open")
    moves = (left.groupBy("sequence_id", F.expr(f"part div {MERGED_PARTITIONS}").alias("parts"))
             .agg(F.sum("length").alias("used"))
             .groupBy("parts").applyInPandas(merge, "sequence_id long, target long, base long"))
    merged = (left.join(moves, "sequence_id")
              .withColumn("sequence_id", F.col("target")).withColumn("offset", F.col("offset") + F.col("base")))
    wanted = [F.col("id").cast(kind).alias(id_col), *columns[1:7]]
    return placed.filter("NOT open").select(wanted).unionByName(merged.select(wanted))
