"""Streaming jobs over a tables directory.

Each job reads its changing table as a file stream (every Parquet file
matching `<name>*.parquet` under the directory, oldest first), runs until
all available input is processed, and returns the current result table.
Progress and output live under the session's checkpoint folder, so a job
started again on the same folders resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators.evaluation import known_closes
from barwise.session import new_table_path, write_table
from barwise.sources.tables import FORECAST_COLUMNS, daily_bars, table_path
from barwise.streaming import bar_indicators, forecast_scoring, quote_ingest

INDICATOR_AS_OF = "2026-12-31"
INDICATOR_YEARS = 10


def _stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table's files as a stream whose batches take all that has arrived.

    Each batch reads the tables it is joined to and rewrites the state it touches, so
    one batch per file would do that work as often as there are files.
    """
    schema = spark.read.parquet(table_path(base_dir, name)).schema
    return (spark.readStream.schema(schema).parquet(f"{base_dir.rstrip('/')}/{name}*.parquet"))


def run_forecast_scoring(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Score the forecast stream into root; resumes from root's checkpoint."""
    stream = _stream(spark, base_dir, "forecasts").select(*FORECAST_COLUMNS)
    closes = known_closes(daily_bars(spark, base_dir))
    query = forecast_scoring.start_forecast_scoring(stream, closes, f"{root}/scores", f"{root}/checkpoint")
    query.awaitTermination()
    return forecast_scoring.current_scores(spark, f"{root}/scores")


def stream_forecast_scoring(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Forecast accuracy per ticker and model, maintained from the forecast stream; resumes from root."""
    return run_forecast_scoring(spark, base_dir, root or new_table_path(spark, "stream_forecast_scoring"))


def run_quote_ingest(spark: SparkSession, base_dir: str, root: str, on_commit=None) -> None:
    """Ingest delivered files and their lines into root; resumes from root's checkpoint."""
    tables = quote_ingest.DeliveryTables(spark, base_dir)
    query = quote_ingest.start_quote_ingest(tables, f"{root}/ingest", f"{root}/checkpoint", on_commit=on_commit)
    query.awaitTermination()


def stream_quote_ingest(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The bar panel with every streamed, accepted delivery merged in, written as a table.

    A run that is given the root of an earlier one goes on where that stopped.
    """
    root = root or new_table_path(spark, "stream_quote_ingest")
    run_quote_ingest(spark, base_dir, root)
    panel = quote_ingest.current_panel(daily_bars(spark, base_dir), spark, f"{root}/ingest")
    return write_table(panel, "streamed_bars")


def run_bar_indicators(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Maintain the indicator panel under root while ingesting deliveries; resumes on restart."""
    keeper = bar_indicators.IndicatorMaintainer(spark, daily_bars(spark, base_dir), f"{root}/ingest",
                                                f"{root}/indicators", INDICATOR_AS_OF, INDICATOR_YEARS)
    keeper.initialise()
    run_quote_ingest(spark, base_dir, root, on_commit=keeper.on_commit)
    return keeper.current()


def stream_bar_indicators(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The indicator panel over warehouse bars and streamed deliveries, written as a table; resumes from root."""
    root = root or new_table_path(spark, "stream_bar_indicators")
    return write_table(run_bar_indicators(spark, base_dir, root), "streamed_indicators")
