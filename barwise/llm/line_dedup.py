"""Line dedup by chunks that the lines themselves delimit.

A rolling hash over the lines holds two of them at a time, and decides whether a chunk begins
at the first. A chunk runs up to where the next one begins, and holds at least two lines, so
that neighbours may share one; the last of a text holds no more. As only the lines themselves
count, a repeated passage is cut alike wherever it stands, whatever was put in before it. Most
pairs of lines begin a chunk, since a chunk must lie within a passage of a few lines to be found.

Chunks are looked up by a digest. Where one stands in more than one place, the match takes in
a line next to it that is the same as in the first place. The bytes of these lines are then
compared, and where they are equal, the lines go in all places but the first.
Blank lines do not count: a chunk goes from one line with text to another, and
holds the blank lines between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import once
from barwise.session import write_table

# A chunk begins at all but one in so many pairs of lines, and always after a pair where the hash lets none begin.
SKIPPED_ONE_IN = 8
NAME_BYTES = 16
# The rolling hash is a polynomial in BASE over the lines' hashes, modulo a prime; its products fit 64 bits.
BASE, PRIME = 1_000_003, 2**31 - 1


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _rolled(before: Column, line: Column) -> Column:
    """The rolling hash once it has taken in a line and holds that and the one before it."""
    return F.pmod(F.pmod(before, F.lit(PRIME)) * BASE + F.pmod(line, F.lit(PRIME)), F.lit(PRIME))


def line_chunks(text: Column) -> Column:
    """The text's chunks: ``first`` and ``last`` line from 1, ``name``, and the lines next to them.

    ``before`` and ``after`` are hashes of the next lines with text, whose numbers are
    ``wide_first`` and ``wide_last``; all four are null at the ends of the text.
    """

    def chunks(lines: Column, filled: Column, hashes: Column) -> Column:
        rolled = F.transform(F.sequence(F.lit(1), F.size(hashes) - 1), lambda i: _rolled(F.get(hashes, i - 1), F.get(hashes, i)))
        begins = once(F.transform(rolled, lambda r: r % SKIPPED_ONE_IN != 0), lambda marks: F.filter(
            F.sequence(F.lit(1), F.size(marks)), lambda i: F.get(marks, i - 1) | ~F.coalesce(F.get(marks, i - 2), F.lit(True))))

        def chunk(i: Column, end: Column) -> Column:
            first, last = F.get(filled, i - 1), F.get(filled, end - 1)
            own = F.array_join(F.slice(lines, first, last - first + 1), "\n")
            return F.struct(first.alias("first"), last.alias("last"),
                            F.substring(F.unhex(F.sha2(own.cast("binary"), 256)), 1, NAME_BYTES).alias("name"),
                            F.get(hashes, i - 2).alias("before"), F.get(hashes, end).alias("after"),
                            F.get(filled, i - 2).alias("wide_first"), F.get(filled, end).alias("wide_last"))

        return once(begins, lambda begins: F.transform(begins, lambda i, k: once(
            F.greatest(i + 1, F.get(begins, k + 1) - 1), lambda end: chunk(i, end))))

    return once(_lines(text), lambda lines: once(
        F.filter(F.sequence(F.lit(1), F.size(lines)), lambda at: F.get(lines, at - 1).rlike(r"\S")),
        lambda filled: F.when(F.size(filled) > 1, once(
            F.transform(filled, lambda at: F.xxhash64(F.get(lines, at - 1))), lambda hashes: chunks(lines, filled, hashes)))))


def _unlike(keyed: DataFrame, matches: DataFrame) -> DataFrame:
    """The matches' ``passage`` values whose lines with text have different bytes in different places."""
    places = matches.select("passage", "here.*").union(matches.select("passage", "kept.*").distinct())
    asked = places.groupBy("key").agg(F.collect_set(F.struct("passage", "first", "last")).alias("asked"))

    def own(lines: Column, place: Column) -> Column:
        within = F.slice(lines, place["first"], place["last"] - place["first"] + 1)
        return F.array_join(F.filter(within, lambda line: line.rlike(r"\S")), "\n")

    found = keyed.join(asked.hint("merge"), "key").select(F.explode_outer(once(_lines(F.col("text")), lambda lines: F.transform(
        "asked", lambda place: F.struct(place["passage"].alias("passage"), own(lines, place).alias("own"))))).alias("one"))
    return found.select("one.*").distinct().groupBy("passage").count().filter("count > 1").select("passage")


def repeated_chunks(keyed: DataFrame) -> DataFrame:
    """(key, first, last) of the lines of every chunk that an earlier place holds, byte for byte."""
    # the outer form, as the plain one adds a filter that works out all chunks again for every line
    places = write_table(keyed.select("key", F.explode_outer(line_chunks(F.col("text"))).alias("chunk"))
                         .select("key", "chunk.*").filter("name IS NOT NULL"), "line-chunks")
    earliest = places.groupBy("name").agg(F.count("*").alias("n"), F.min(F.struct(
        "key", "first", "last", "before", "after", "wide_first", "wide_last")).alias("earliest"))
    again = places.join(earliest.filter("n > 1"), "name").filter(
        (F.col("key") != F.col("earliest.key")) | (F.col("first") != F.col("earliest.first")))
    same_before, same_after = (F.col(c) == F.col(f"earliest.{c}") for c in ("before", "after"))

    def span(place: str) -> Column:
        return F.struct(F.col(f"{place}key").alias("key"),
                        F.when(same_before, F.col(f"{place}wide_first")).otherwise(F.col(f"{place}first")).alias("first"),
                        F.when(same_after, F.col(f"{place}wide_last")).otherwise(F.col(f"{place}last")).alias("last"))

    passage = F.struct("name", F.when(same_before, F.col("before")).alias("before"), F.when(same_after, F.col("after")).alias("after"))
    matches = write_table(again.select(passage.alias("passage"), span("").alias("here"), span("earliest.").alias("kept")), "line-matches")
    # Sent to all tasks, as equal digests of different bytes are next to impossible, and a common passage then stays spread out.
    return matches.join(F.broadcast(_unlike(keyed, matches)), "passage", "left_anti").select("here.*")


def _kept_lines(lines: Column, spans: Column) -> Column:
    """The lines outside all spans, in order."""
    gone = F.flatten(F.transform(spans, lambda span: F.sequence(span["first"], span["last"])))
    return F.transform(F.array_except(F.sequence(F.lit(1), F.size(lines)), gone), lambda at: F.get(lines, at - 1))


def remove_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All input rows and columns, with repeated passages of lines cut out of the text.

    Adds ``n_lines`` and ``n_removed_lines``, which replace columns of these
    names. Which copy of a passage stays is fixed by a hash of id and text; of every
    line, at least the first copy stays. A null text stays null; single lines are
    never removed, with or without blank lines around them. Rows equal in id and text
    are treated alike.
    """
    same = [c for c in docs.columns if c not in (text_col, "n_lines", "n_removed_lines")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.struct(F.xxhash64(F.col(id_col).cast("string"), text, F.col(text_col).isNull()).alias("a"), F.hash(text).alias("b"))
    keyed = docs.select(F.struct(*same).alias("row"), F.col(text_col).alias("text"), key.alias("key"))
    gone = write_table(repeated_chunks(keyed.select("key", "text")).groupBy("key").agg(
        F.collect_set(F.struct("first", "last")).alias("gone")), "repeated-line-chunks")
    cut = once(_lines(F.col("text")), lambda lines: once(_kept_lines(lines, F.col("gone")), lambda kept: F.struct(
        F.array_join(kept, "\n").alias("text"), (F.size(lines) - F.size(kept)).alias("n_gone"))))
    # The texts are shuffled once at every size; the lines to cut grow with them, and are never sent to all tasks.
    joined = keyed.join(gone.hint("merge"), "key", "left").withColumn("cut", F.when(F.col("gone").isNotNull(), cut))
    out = {c: F.col("row").getField(c) for c in same} | {
        text_col: F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.col("cut.text")),
        "n_lines": F.size(_lines(F.col("text"))).cast("long"),
        "n_removed_lines": F.coalesce("cut.n_gone", F.lit(0)).cast("long")}
    order = [*docs.columns, *(c for c in ("n_lines", "n_removed_lines") if c not in docs.columns)]
    return joined.select(*(out[c].alias(c) for c in order))
