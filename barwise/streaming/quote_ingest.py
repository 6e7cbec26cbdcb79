"""Continuous ingest of delivered quote files into the bar panel.

Two tables grow as deliveries arrive: the list of files and the files' lines. Either can
come first, and a file's lines can come in several parts. Both are read as streams, which
say which files have changed. These are judged again from all that is there of them,
with the same operators as the batch ingest, and accepted rows and verdicts are
committed once per batch id. Of each file the newest verdict counts. A file whose lines or
list entry are still missing contributes nothing until they arrive.

The merged panel is the warehouse panel with every accepted file upserted; the merge ranks
rows by (delivered_at, file_id), so the result does not depend on arrival order,
batching or restarts.

Note: a table format with MERGE support (Delta Lake, Iceberg) would let
each batch upsert only the touched (ticker, day) rows in place; with plain
Parquet the panel is derived from the committed delivery log instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwise.operators.merge import merge_deliveries
from barwise.operators.repair import distinct_bars
from barwise.sources import quotes
from barwise.sources.tables import table_path
from barwise.streaming.commits import BatchCommitter

ACCEPTED_SCHEMA = ("file_id bigint, ticker string, trade_date date, open double, high double, low double, "
                   "close double, adj_close double, volume double, open_int bigint, delivered_at timestamp")
REJECTED_SCHEMA = "file_id bigint, path string, delivery_id bigint, reason string"
# The committed delivery log is laid out by a hash bucket of the ticker, so
# work that needs only some tickers reads only their buckets.
TICKER_BUCKETS = 64
# A batch writes at most about so many files into each bucket's folder, however many tasks it has.
FILES_PER_BUCKET = 4


def ticker_bucket(col: str = "ticker"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(TICKER_BUCKETS)).cast("int")


def bucketed(rows: DataFrame) -> DataFrame:
    """Rows with their ticker's bucket, dealt so that each bucket is written by a few tasks only.

    Days are dealt apart too, as one ticker can have a large share of all rows.
    """
    part = F.pmod(F.xxhash64("trade_date"), F.lit(FILES_PER_BUCKET))
    return rows.withColumn("bucket", ticker_bucket()).repartition("bucket", part)


class DeliveryTables:
    """The growing tables of files and their lines, under a folder, as streams and as they are now."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark, self.base = spark, base_dir.rstrip("/")
        self.schemas = {name: spark.read.parquet(table_path(base_dir, name)).schema for name in ("quote_files", "quote_lines")}

    def _path(self, name: str) -> str:
        return f"{self.base}/{name}*.parquet"

    def changed_files(self) -> DataFrame:
        """A stream of the ids of files that have a new list entry or new lines.

        A batch takes all that has arrived: in several small ones, files whose entry and
        lines came apart would be judged again and again.
        """
        files, lines = (self.spark.readStream.schema(schema)
                        .parquet(self._path(name)).select(F.col("file_id").cast("bigint")) for name, schema in self.schemas.items())
        return files.unionByName(lines)

    def _rows(self, name: str, ids: DataFrame, span: tuple[int, int], key: list[str]) -> DataFrame:
        # ids rise with time, so their span lets the scan skip most of an older table
        there = self.spark.read.schema(self.schemas[name]).parquet(self._path(name)).filter(F.col("file_id").between(*span))
        return there.join(ids, "file_id", "left_semi").dropDuplicates(key)

    def contents(self, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
        """List entries and lines that are there now of the files with these ids; what was sent twice counts once."""
        span = ids.agg(F.min("file_id"), F.max("file_id")).first()
        files = self._rows("quote_files", ids, span, ["file_id"])
        return (files.withColumn("delivered_at", F.col("delivered_at").cast("timestamp")),
                self._rows("quote_lines", ids, span, ["file_id", "line_no"]))


def start_quote_ingest(tables: DeliveryTables, out_root: str, checkpoint: str,
                       on_commit: Callable[[DataFrame, DataFrame, int], None] | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; committed batches land under out_root.

    on_commit(accepted_rows, judged, batch_id) runs before a batch's rows are committed, for
    downstream incremental work; judged holds the file_id and ticker of every file in the batch.
    """
    committer = BatchCommitter(tables.spark, out_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if committer.committed(batch_id):
            return
        ids = batch.filter("file_id IS NOT NULL").distinct().persist()
        try:
            if ids.isEmpty():
                return
            files, lines = tables.contents(ids)
            # A micro-batch's rows are read by the downstream step and by the
            # commit; keep them for the batch instead of parsing the files again.
            accepted, rejected, _ = quotes.ingest(files, lines)
            accepted = accepted.persist()
            judged = files.select("file_id", quotes.ticker_from_path("path").alias("ticker"))
            if on_commit is not None:
                on_commit(accepted, judged, batch_id)
            committer.write(batch_id, {"delivered": bucketed(accepted),
                                       "quarantine": rejected, "judged": judged.select("file_id")},
                            partition_by={"delivered": ["bucket"]})
            accepted.unpersist()
        finally:
            ids.unpersist()

    writer = tables.changed_files().writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _newest(committer: BatchCommitter, name: str, schema: str) -> DataFrame:
    """A table's rows from the batch that judged their file last."""
    last = committer.read("judged", "file_id bigint").groupBy("file_id").agg(F.max("batch_id").alias("batch_id"))
    return committer.read(name, schema).join(last, ["file_id", "batch_id"], "left_semi").drop("batch_id")


def delivered_rows(spark: SparkSession, out_root: str, buckets: list[int] | None = None) -> DataFrame:
    """Every committed accepted row, or only those of the given ticker buckets."""
    rows = _newest(BatchCommitter(spark, out_root), "delivered", ACCEPTED_SCHEMA + ", bucket int")
    if buckets is not None:
        rows = rows.filter(F.col("bucket").isin(buckets))
    return rows.drop("bucket")


def quarantined_files(spark: SparkSession, out_root: str) -> DataFrame:
    """Every committed rejected file with its reason."""
    return _newest(BatchCommitter(spark, out_root), "quarantine", REJECTED_SCHEMA)


def current_panel(bars: DataFrame, spark: SparkSession, out_root: str) -> DataFrame:
    """The warehouse panel with every committed delivery upserted."""
    return merge_deliveries(distinct_bars(bars), delivered_rows(spark, out_root))
