"""Benchmark decontamination: a prefix-filtered set join.

Each benchmark item is cut into windows of consecutive words, and each window is a
set of shingles. A window occurs in a document only where all its shingles do, so
it is enough to look for one of them: the one that is rarest in the documents.
Where that shingle stands, the words before and after it must leave room for the
window, and are then compared with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import plain_word_count, plain_words_column, text_hash_column
from barwise.session import write_table

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
# Longer texts are searched in parts, as every place in a text carries the words of its part.
PART_WORDS = 1000
# Shingles sent to every task: at most 8 bytes each, and a hash table of about four times that.
MAX_BROADCAST = 1_000_000


def _hashed(words: str, first: Column, size: Column | int) -> Column:
    return F.xxhash64(F.slice(words, first, size))


def item_windows(benchmark: DataFrame, item_col: str, text_col: str, width: int) -> DataFrame:
    """(item, window) for each run of ``width`` words; a shorter item is one window."""
    return (benchmark.select(F.col(item_col).cast("string").alias("item"), plain_words_column(F.col(text_col)).alias("words"))
            .withColumn("n", F.size("words")).filter("n > 0")
            .withColumn("first", F.explode(F.sequence(F.lit(1), F.greatest(F.col("n") - width + 1, F.lit(1)))))
            .select("item", F.slice("words", F.col("first"), F.least("n", F.lit(width))).alias("window")).distinct())


def _parts(docs: DataFrame, width: int) -> DataFrame:
    """(key, start, lead, words): parts of the texts, with ``lead`` words before word ``start`` and some after the part."""
    lead = F.least("start", F.lit(width))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(PART_WORDS))
    return docs.select("key", "words", F.explode_outer(starts).alias("start")).select(
        "key", "start", lead.alias("lead"),
        F.slice("words", F.col("start") - lead + 1, lead + PART_WORDS + 2 * width).alias("words"))


def shingle_places(docs: DataFrame, shingles: DataFrame, size: int, width: int) -> DataFrame:
    """Places in documents where one of the shingles of ``size`` words stands.

    docs has (row, key, words). Returns (key, hash, at, before, around): the place
    counted from 1, and the words around it that a window could cover.
    """
    known = shingles.filter(F.col("size") == size).select("hash").distinct()
    if known.count() <= MAX_BROADCAST:
        known = F.broadcast(known)
    # the last place of the part where a shingle has room
    last = F.least(F.col("lead") + PART_WORDS, F.size("words") - size + 1)
    hashes = F.when(last > F.col("lead"), F.transform(F.sequence(F.col("lead") + 1, last), lambda at: _hashed("words", at, size)))
    # the outer form, as the plain one adds a filter that hashes everything again
    return (_parts(docs, width).select("key", "start", "lead", "words", F.posexplode_outer(hashes).alias("place", "hash"))
            .join(known, "hash")
            .withColumn("at", F.col("start") + F.col("place") + 1)
            .withColumn("here", F.col("lead") + F.col("place"))
            .withColumn("before", F.least("here", F.lit(width - size)))
            .select("key", "hash", "at", "before", F.slice(
                "words", F.col("here") - F.col("before") + 1, F.col("before") + width).alias("around")))


def window_places(docs: DataFrame, windows: DataFrame, width: int, shingle_words: int) -> DataFrame:
    """(key, first, last, window) for every place where a window's words stand, from 1."""
    sets = (windows.select("window").distinct()
            .withColumn("size", F.least(F.size("window"), F.lit(shingle_words)))
            .withColumn("offset", F.explode(F.expr("sequence(0, size(window) - size)")))
            .withColumn("hash", _hashed("window", F.col("offset") + 1, F.col("size"))))
    sets = write_table(sets, "benchmark-shingles")
    spark, places = docs.sparkSession, None
    for row in sorted(sets.select("size").distinct().collect()):  # at most shingle_words sizes
        own = shingle_places(docs, sets, row["size"], width)
        places = own if places is None else places.unionByName(own)
    if places is None:
        return spark.createDataFrame([], "key long, first int, last int, window array<string>")
    places = write_table(places, "shingle-places")
    counts = places.groupBy("hash").agg(F.count("*").alias("n"))
    # all shingles of a window must be there, so the prefix is the rarest one
    prefix = sets.join(counts, "hash").groupBy("window").agg(
        F.count("*").alias("found"), F.min(F.struct("n", "hash", "offset", "size")).alias("rarest"))
    prefix = write_table(prefix.filter(F.expr("found = size(window) - rarest.size + 1"))
                         .select("window", "rarest.hash", "rarest.offset"), "benchmark-prefixes")
    length = F.size("window")
    fits = (F.col("before") >= F.col("offset")) & (F.size("around") - F.col("before") >= length - F.col("offset"))
    first = F.col("at") - F.col("offset")
    return (places.join(prefix, "hash").filter(fits)
            .filter(F.slice("around", F.col("before") - F.col("offset") + 1, length) == F.col("window"))
            .select("key", first.alias("first"), (first + length - 1).alias("last"), "window"))


def _covered(spans: Column) -> Column:
    """How many words sorted spans cover together."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("last"))
    return F.aggregate(spans, start, lambda done, span: F.struct(
        (done["words"] + F.greatest(span["last"] - F.greatest(done["last"], span["first"] - 1), F.lit(0)))
        .alias("words"), F.greatest(done["last"], span["last"]).alias("last")))["words"]


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window_words: int = WINDOW_WORDS,
                       shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Words of each document that lie in a window of a benchmark item.

    Returns (id, ``n_words``, ``n_hit``, ``items``), one row per input row;
    ``items`` holds the ids, as sorted strings, of the items with a window in the
    document. Null texts have no words, items without words no windows. Repeated
    items count once.
    """
    windows = write_table(item_windows(benchmark, item_col, item_text_col, window_words), "benchmark-windows")
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(
        F.col(id_col).cast("string"), text_hash_column(F.col(text_col))).alias("key"))
    words = keyed.select("key", plain_words_column(F.col("text")).alias("words"))
    places = write_table(window_places(words, windows, window_words, shingle_words), "window-places")
    hits = places.groupBy("key").agg(_covered(F.array_sort(F.collect_set(F.struct("first", "last")))).alias("n_hit"))
    items = (places.select("key", "window").distinct().join(windows, "window")
             .groupBy("key").agg(F.array_sort(F.collect_set("item")).alias("items")))
    found = write_table(hits.join(items, "key", "left"), "contaminated")
    return (keyed.select("id", "key", plain_word_count(F.col("text")).cast("long").alias("n_words")).join(found, "key", "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
