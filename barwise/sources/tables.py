"""Readers for the warehouse tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a base
directory. Readers select only the columns the operators use, so the Parquet
scan prunes the rest and later filters reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BAR_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "volume", "open_int"]
FORECAST_COLUMNS = ["forecast_id", "ticker", "model", "target_date", "prediction", "made_at"]
FILE_COLUMNS = ["file_id", "delivery_id", "path", "feed", "delivered_at"]
LINE_COLUMNS = ["file_id", "path", "line_no", "line"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse panel: one row per ticker and trading day, possibly repeated."""
    return read_table(spark, base_dir, "daily_bars").select(*BAR_COLUMNS)


def thin_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars of rarely traded tickers, kept apart from the warehouse panel."""
    return read_table(spark, base_dir, "thin_bars").select(*BAR_COLUMNS)


def forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submitted next-close predictions, with revisions and repeats."""
    return read_table(spark, base_dir, "forecasts").select(*FORECAST_COLUMNS)


def quote_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per delivered quote file."""
    return read_table(spark, base_dir, "quote_files").select(*FILE_COLUMNS)


def quote_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw text of the delivered files, one row per physical line."""
    return read_table(spark, base_dir, "quote_lines").select(*LINE_COLUMNS)
