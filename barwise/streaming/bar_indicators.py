"""The indicator panel kept current as quote deliveries stream in.

Runs on top of the ingest stream. After a micro-batch's accepted rows are
known, only the tickers they touch are recomputed: their merged history
(warehouse rows plus every committed delivery, this batch included) is
repaired and given the eight indicators again, so restated and late days
propagate into every window they affect. Each recomputation is committed as
a new version of those tickers; the current panel takes, per ticker, the
rows of its newest version. A ticker's history is bounded by the trading
calendar, and the delivery log is read only in the ticker buckets the batch
touched, so the work per batch grows with the tickers touched, not with the
panel or the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators.merge import merge_deliveries
from barwise.operators.panel import prepare_panel
from barwise.operators.repair import distinct_bars
from barwise.streaming.commits import BatchCommitter
from barwise.streaming.quote_ingest import ACCEPTED_SCHEMA, delivered_rows, ticker_bucket

INDICATOR_OUTPUT = ["ticker", "trade_date", "close", "volume", "daily_return", "ma_7", "ma_30",
                    "volatility_30", "rsi", "bb_width", "volume_ma", "volume_ratio"]
PANEL_SCHEMA = ("ticker string, trade_date date, close double, volume double, daily_return double, "
                "ma_7 double, ma_30 double, volatility_30 double, rsi double, bb_width double, "
                "volume_ma double, volume_ratio double")
# The version written from the warehouse panel alone, before any delivery.
INITIAL_VERSION = 0


def _indicators(bars: DataFrame, delivered: DataFrame, as_of: str, years: int) -> DataFrame:
    merged = merge_deliveries(distinct_bars(bars), delivered).drop("file_id")
    return prepare_panel(merged, as_of, years).select(*INDICATOR_OUTPUT)


class IndicatorMaintainer:
    """Recomputes and commits the indicators of the tickers each batch touches."""

    def __init__(self, spark: SparkSession, bars: DataFrame, ingest_root: str, out_root: str,
                 as_of: str, years: int):
        self.spark, self.bars = spark, bars
        self.ingest_root, self.as_of, self.years = ingest_root, as_of, years
        self.committer = BatchCommitter(spark, out_root)

    def initialise(self) -> None:
        """Indicators of every warehouse ticker, committed once as the starting version."""
        empty = self.spark.createDataFrame([], ACCEPTED_SCHEMA)
        self.committer.write(INITIAL_VERSION, {"panel": _indicators(self.bars, empty, self.as_of, self.years)})

    def on_commit(self, accepted: DataFrame, judged: DataFrame, batch_id: int) -> None:
        """Recompute the touched tickers with this batch's rows and all committed ones of other files."""
        version = batch_id + 1
        if self.committer.committed(version):
            return
        touched = judged.select("ticker").distinct()
        # At most TICKER_BUCKETS small ints reach the driver; they prune the log's folders.
        buckets = [r[0] for r in touched.select(ticker_bucket()).distinct().collect()]
        before = delivered_rows(self.spark, self.ingest_root, buckets).join(judged.select("file_id"), "file_id", "left_anti")
        delivered = before.unionByName(accepted).join(touched, "ticker", "left_semi")
        bars = self.bars.join(touched, "ticker", "left_semi")
        fresh = _indicators(bars, delivered, self.as_of, self.years)
        self.committer.write(version, {"panel": fresh, "touched": touched})

    def current(self) -> DataFrame:
        """Per ticker, the rows of its newest committed version."""
        panel = self.committer.read("panel", PANEL_SCHEMA)
        touched = self.committer.read("touched", "ticker string")
        initial = self.committer.read("panel", PANEL_SCHEMA).filter(F.col("batch_id") == INITIAL_VERSION)
        versions = (touched.unionByName(initial.select("ticker", "batch_id").distinct())
                           .groupBy("ticker").agg(F.max("batch_id").alias("batch_id")))
        return panel.join(versions, ["ticker", "batch_id"]).select(*INDICATOR_OUTPUT)
