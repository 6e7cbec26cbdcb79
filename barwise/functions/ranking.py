"""Distributed dense numbering of a whole table.

A window with no partition key sorts every row in one task. To number a
table that grows with the data (one row per ticker, say), sort it with a
range exchange instead, count each sorted partition, and add the counts of
the partitions before it. Only one row per partition reaches the offset
computation, and that table is bounded by the partition count, so it is safe
to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.session import table_root


def global_row_number(df: DataFrame, order: list[Column], out: str = "row_no") -> DataFrame:
    """Number rows 1..n in the given total order, without a single-partition sort.

    The order must be total (break ties explicitly) for the numbers to be
    deterministic. The sorted, tagged table is checkpointed so the counts and
    the rows are read from the same materialised partitions.
    """
    table_root(df.sparkSession)
    tagged = (df.orderBy(*order)
                .withColumns({"_part": F.spark_partition_id(),
                              "_mid": F.monotonically_increasing_id()})
                .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    pos = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_part")
                  .withColumn(out, (F.col("_offset") + pos + 1).cast("int"))
                  .drop("_part", "_mid", "_offset"))
