"""Hard negatives: for an anchor and a similar item of its label, similar items of other labels.

The items are cut into shards. In each, every dimension has the items in sorted order, and
an anchor reads these lists from their high or their low end, as its own number is positive
or negative. What lists have shown is scored for all anchors at once, by exact whole numbers.
An item that no list has shown yet cannot score more than the anchor would with the numbers
where it stands in each list. Once this threshold is strictly below the last score that an
anchor still needs, and thus below any tie, the anchor reads no further.

The best items of all shards are then put together. This is done twice: for the positives,
and for the negatives within the range of scores that each positive allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.session import ship_package, write_table

SHARD_ITEMS = 65_536
LEAST_SHARD = 2_048
ANCHORS_AT_ONCE = 128
# The lists are read up to these parts of their length, each time from both ends.
DEPTHS = (1 / 64, 1 / 16, 1 / 4, 1)
# Whole numbers up to this size are exact as doubles, whose products are much faster.
EXACT = 2**53

_FOUND = "anchor_id long, slot int, id long, score long"


def usable_items(items: DataFrame, id_col: str, vector_col: str, label_col: str, scale: float) -> DataFrame:
    """(id, label, vector) of items that have all three, with components as whole numbers."""
    vector = F.col(vector_col)
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    kept = items.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable)
    # of rows with the same id, one stays
    return kept.select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("string").alias("label"), whole.alias(
        "vector")).alias("item")).groupBy("id").agg(F.min("item").alias("item")).select("id", "item.label", "item.vector")


def _hundredths(number: Column) -> Column:
    """A hundredth of a whole number, rounded down."""
    return F.call_function("div", number - F.pmod(number, F.lit(100)), F.lit(100))


def _stacked(vectors: pd.Series, width: int | None = None) -> np.ndarray:
    """The vectors as rows of one width; missing last components are zero, further ones are cut off."""
    width = max(map(len, vectors), default=0) if width is None else width
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in enumerate(vectors):
        out[row, :len(vector)] = vector[:width]
    return out


def _first(scores: np.ndarray, ids: np.ndarray, k: int, nothing: float) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row and their ids; of equal scores the first ones, as ids rise."""
    best, rows = [], np.arange(len(scores))
    for _ in range(min(k, len(ids))):
        at = scores.argmax(axis=1)
        best.append((scores[rows, at], ids[at]))
        scores[rows, at] = nothing
    return np.column_stack([x[0] for x in best]), np.column_stack([x[1] for x in best])


class Shard:
    """Some of the items, in the order in which the ends of their sorted lists show them."""

    def __init__(self, items: pd.DataFrame):
        items = items.sort_values("id")
        ids, labels, vectors = items["id"].to_numpy(), items["label"].to_numpy(), _stacked(items["vector"])
        n = len(ids)
        lists, shown = np.sort(vectors, axis=0), np.full(n, n)
        place = np.minimum(np.arange(n), np.arange(n)[::-1])
        for column in vectors.T:
            by_value = np.argsort(column, kind="stable")
            shown[by_value] = np.minimum(shown[by_value], place)
        self.most, self.width = int(np.abs(vectors).max(initial=0)), vectors.shape[1]
        self.rounds, done = [], 0
        for depth in sorted({int(n * part) for part in DEPTHS} - {0}):
            whole = 2 * depth >= n
            new = np.flatnonzero((shown >= done) & (whole | (shown < depth)))  # their ids still rise
            # what stands next in each list, from the high and from the low end
            following = None if whole else (lists[n - 1 - depth], lists[depth])
            self.rounds.append((ids[new], labels[new], vectors[new], following))
            done = depth
            if whole:
                break

    def best(self, anchors: pd.DataFrame, k: int) -> pd.DataFrame:
        """The first k items that fit each anchor.

        Anchors have (id, label, vector, low, high). Items of the same label fit where ``low`` is null;
        else those of other labels do, with k for each range of scores from ``low`` to ``high``.
        """
        vectors = _stacked(anchors["vector"], self.width)
        exact = self.most * int(np.abs(vectors).max(initial=0)) * self.width < EXACT
        kind, top = (np.float64, np.inf) if exact else (np.int64, 2**62)
        negative = anchors["low"].iloc[0] is not None
        slots = max(map(len, anchors["low"])) if negative else 1
        low, high = np.full((len(anchors), slots), top, kind), np.full((len(anchors), slots), -top, kind)
        if negative:
            for row, ranges in enumerate(zip(anchors["low"], anchors["high"], strict=True)):
                for slot, (a, b) in enumerate(zip(*ranges, strict=True)):
                    if a <= b:
                        low[row, slot], high[row, slot] = a, b
        else:
            low, high = high, low
        scores, found = np.full((*low.shape, k), -top, kind), np.zeros((*low.shape, k), np.int64)
        own, own_label = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        reading, vectors = np.arange(len(anchors)), vectors.astype(kind)
        for ids, labels, items, following in self.rounds:
            if len(ids) and len(reading):
                all_scores = vectors[reading] @ items.T.astype(kind)
                alike = own_label[reading, None] == labels[None, :]
                all_scores[alike if negative else ~alike | (own[reading, None] == ids[None, :])] = -top
                for slot in range(slots):
                    within = (all_scores >= low[reading, slot, None]) & (all_scores <= high[reading, slot, None])
                    new_scores, new_ids = _first(np.where(within, all_scores, -top), ids, k, -top)
                    merged = np.concatenate([scores[reading, slot], new_scores], axis=1)
                    merged_ids = np.concatenate([found[reading, slot], new_ids], axis=1)
                    order = np.lexsort((merged_ids, -merged), axis=1)[:, :k]
                    scores[reading, slot] = np.take_along_axis(merged, order, axis=1)
                    found[reading, slot] = np.take_along_axis(merged_ids, order, axis=1)
            if following is not None:
                a, (high_end, low_end) = vectors[reading], following
                threshold = np.maximum(a, 0) @ high_end.astype(kind) + np.minimum(a, 0) @ low_end.astype(kind)
                needed = np.maximum(scores[reading, :, -1], low[reading])
                reading = reading[~(threshold[:, None] < needed).all(axis=1)]
        row, slot, place = np.nonzero(scores != -top)
        return pd.DataFrame({"anchor_id": own[row], "slot": slot, "id": found[row, slot, place],
                             "score": scores[row, slot, place].astype(np.int64)})


def _search(items: DataFrame, anchors: DataFrame, k: int, shards: int) -> DataFrame:
    """(anchor_id, slot, id, score, rank): the first k items for each anchor, or for each of its ranges."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, shard = [], None
        for batch in batches:
            # a shard's items come before the anchors
            held.append(batch[~batch["is_anchor"]])
            asking = batch[batch["is_anchor"]]
            if len(asking) and shard is None:
                shard, held = Shard(pd.concat(held)), []
            for at in range(0, len(asking), ANCHORS_AT_ONCE):
                yield shard.best(asking.iloc[at:at + ANCHORS_AT_ONCE], k)

    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    dealt = items.withColumns({"shard": F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"), "is_anchor": F.lit(False)}).unionByName(
        anchors.withColumns({"shard": every_shard, "is_anchor": F.lit(True)}), allowMissingColumns=True)
    found = (dealt.repartitionById(shards, "shard").sortWithinPartitions("is_anchor")
             .select("is_anchor", "id", "label", "vector", "low", "high").mapInPandas(read, _FOUND))
    best_first = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)


def hard_negatives(items: DataFrame, anchors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95),
                   scale: float = 256, shard_items: int = SHARD_ITEMS) -> DataFrame:
    """For each anchor and each of its positives, the best items of other labels that score a share of the positive's score.

    ``anchors`` has the ids of the items to ask for, and every item is compared with them. A
    score is the inner product of two vectors, whose components are multiplied by ``scale`` and
    rounded down first. An anchor's positives are the best other items of its label.
    ``percent`` holds the least and the greatest share. Higher scores come first, then
    smaller ids. Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Items without an id, a label or a vector take no part, nor do those with a component that is
    null or not finite. Of rows with the same id, the least by label and vector counts.
    Shorter vectors are filled up with zeros. Scores must be below 2**62. A positive
    without fitting items has no rows, and neither has an empty table. Anchors that are
    repeated or not among the items change nothing.
    """
    spark = items.sparkSession
    ship_package(spark)
    usable = write_table(usable_items(items, id_col, vector_col, label_col, scale), "mined-items")
    n = usable.count()
    shards = max(1, -(-n // shard_items), min(spark.sparkContext.defaultParallelism, n // LEAST_SHARD))
    asked = usable.join(anchors.select(F.col(id_col).cast("long").alias("id")), "id", "left_semi")
    nothing = F.lit(None).cast("array<long>")
    alike = write_table(_search(usable, asked.withColumns({"low": nothing, "high": nothing}), positives, shards), "positives")

    score, (least, most) = F.col("score"), percent
    low = -_hundredths(-least * score)
    limits = alike.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct(
        "rank", low.alias("low"), _hundredths(most * score).alias("high")))).alias("limits"))
    ranged = asked.join(limits.withColumnRenamed("anchor_id", "id"), "id").select(
        "id", "label", "vector", "limits.low", "limits.high")
    mined = _search(usable, ranged, negatives, shards)
    return (mined.withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
            .join(alike.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"),
                               F.col("score").alias("positive_score")), ["anchor_id", "slot"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
