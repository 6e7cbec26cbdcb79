"""Mined negatives against a comparison of all pairs. All vectors are made up for the tests."""

import math
import random

import pytest

from barwise.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score int, slot string"


def plain(rows, anchors, scale):
    """All rows of the result, by brute force; ids must differ."""
    usable = {i: ([math.floor(scale * x) for x in v], label) for i, v, label in rows
              if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}

    def ranked(a, wanted):
        scored = [(-sum(x * y for x, y in zip(usable[a][0], v, strict=False)), i) for i, (v, label) in usable.items()
                  if i != a and wanted(label)]
        return [(i, -s) for s, i in sorted(scored)]

    found = set()
    for a in set(anchors) & set(usable):
        own = usable[a][1]
        others = ranked(a, lambda label: label != own)
        for positive, score in ranked(a, lambda label: label == own)[:5]:
            fitting = [(i, s) for i, s in others if 50 * score <= 100 * s <= 95 * score][:3]
            found |= {(a, positive, rank, i, score, s) for rank, (i, s) in enumerate(fitting, 1)}
    return found


def made_up_rows(width, spread):
    rng = random.Random(width)
    centres = [[rng.gauss(0, spread) for _ in range(width)] for _ in range(4)]
    rows = [(i, [rng.gauss(x, 0.1) for x in centres[i % 4]], rng.randint(0, 3)) for i in range(400)]
    rows += [(1000 + i, [0.5] * width, i % 3) for i in range(60)]  # many that tie
    return [*rows, (2000, None, 1), (2001, [None] * width, 1), (2002, [float("nan")] * width, 1), (2003, [0.1] * width, None),
            (None, [0.2] * width, 1), (2004, [], 2), (2005, [0.3], 2), (2006, [float("-inf")] + [0.0] * (width - 1), 1)]


@pytest.mark.parametrize(("width", "spread", "scale", "shard"), [(2, 0.6, 256, 50), (16, 0.3, 256, 10_000), (3, 1.0, 2.0**26, 100)])
def test_negatives_equal_those_of_all_pairs(spark, width, spread, scale, shard):
    rows = [(i, v and [None if x is None else float(f"{x:.2f}") if math.isfinite(x) else x for x in v], label)
            for i, v, label in made_up_rows(width, spread)]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
    stored = [(r["vec_id"], r["embedding"], r["label"]) for r in table.collect()]
    anchors = [*range(0, 400, 25), 1000, 1003, 2001, 2004, 9999]
    asked = spark.createDataFrame([(i,) for i in anchors], "vec_id long")
    found = [tuple(r) for r in hard_negatives(table, asked, scale=scale, shard_items=shard).collect()]
    expected = plain(stored, anchors, scale)
    assert len(found) == len(expected) > 20
    assert set(found) == expected


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, [1.0], 0, 1, "x"), (2, [1.0], 0, 1, "x"), (3, [0.9], 1, 1, "x")]
    table = spark.createDataFrame(rows + rows, SCHEMA)
    asked = table.select("vec_id").filter("vec_id = 1")
    assert [tuple(r) for r in hard_negatives(table, asked).collect()] == [(1, 2, 1, 3, 65536, 58880)]
    assert hard_negatives(table.limit(0), asked).count() == 0
    assert hard_negatives(table, asked.limit(0)).count() == 0
