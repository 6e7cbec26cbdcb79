"""Quote files read straight from a folder of `<ticker>.txt` files.

Produces the same two tables the warehouse keeps for delivered files --
one row per file and one row per physical line -- so the header-bound parser
and validator in `barwise.sources.quotes` apply unchanged. Each file is read
whole into one row and split into numbered lines; a quote file holds one
ticker's history, which the trading calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.sources import quotes


def read_quote_folder(spark: SparkSession, folder: str, pattern: str = "*.txt") -> tuple[DataFrame, DataFrame]:
    """(files, lines) for every file in folder matching pattern (not recursive).

    file_id is a hash of the path, so it is stable across runs; delivered_at
    is the file's modification time, so a newer copy of a ticker wins when
    the rows are merged into a panel.
    """
    raw = (spark.read.option("pathGlobFilter", pattern).text(folder, wholetext=True)
                .select(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
                        .alias("path"),
                        F.col("_metadata.file_modification_time").alias("delivered_at"),
                        "value"))
    keyed = raw.withColumn("file_id", F.xxhash64("path"))
    files = keyed.select("file_id", F.lit(None).cast("bigint").alias("delivery_id"), "path",
                         F.lit("folder").alias("feed"), "delivered_at")
    lines = (keyed.select("file_id", "path", F.posexplode(F.split("value", "\n")).alias("_i", "line"))
                  .select("file_id", "path", (F.col("_i") + 1).cast("int").alias("line_no"), "line"))
    return files, lines


def load_quote_folder(spark: SparkSession, folder: str, pattern: str = "*.txt") -> tuple[DataFrame, DataFrame]:
    """(accepted bars, rejected files) of a folder of quote files, validated file by file."""
    files, lines = read_quote_folder(spark, folder, pattern)
    accepted, rejected, _ = quotes.ingest(files, lines)
    return accepted, rejected
