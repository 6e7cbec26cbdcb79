"""Streaming jobs fed in pieces, stopped and restarted, against their batch results."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from barwise.operators.panel import prepare_panel
from barwise.plans import forecasts, streams
from barwise.streaming import quote_ingest
from tests.oracle import assert_same_rows

PIECES = 4


def _link(src_dir, dst_dir, name):
    os.symlink(os.path.join(src_dir, f"{name}.parquet"), os.path.join(dst_dir, f"{name}.parquet"))


def _write_piece(table, folder, name, i):
    path = os.path.join(folder, f"{name}-{i:04d}.parquet")
    pq.write_table(table, path)
    # File streams take files in modification-time order.
    os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _pieces(table, order_col):
    table = table.take(pc.sort_indices(table, [(order_col, "ascending")]))
    size = -(-table.num_rows // PIECES)
    parts = [table.slice(i * size, size) for i in range(PIECES)]
    # Deliver the third piece before the second, and send the last one twice.
    return [parts[0], parts[2], parts[1], parts[3], parts[3]]


def _staged(sf01, table, order_col, keep):
    """A tables folder whose `table` arrives as several files; the table's own
    file is left empty so the stream can take its schema from it."""
    folder = tempfile.mkdtemp(prefix="run-stream-")
    for name in keep:
        _link(sf01, folder, name)
    full = pq.read_table(os.path.join(sf01, f"{table}.parquet"))
    own = os.path.join(folder, f"{table}.parquet")
    pq.write_table(full.slice(0, 0), own)
    os.utime(own, (1_600_000_000, 1_600_000_000))
    return folder, _pieces(full, order_col)


def test_forecast_scoring_survives_restart(spark, sf01):
    folder, parts = _staged(sf01, "forecasts", "made_at", ["daily_bars"])
    root = tempfile.mkdtemp(prefix="run-score-")
    for i, part in enumerate(parts[:2]):
        _write_piece(part, folder, "forecasts", i)
    streams.run_forecast_scoring(spark, folder, root)
    for i, part in enumerate(parts[2:], start=2):
        _write_piece(part, folder, "forecasts", i)
    got = streams.run_forecast_scoring(spark, folder, root)
    expected = forecasts.forecast_error_metrics(spark, sf01).toPandas()
    assert_same_rows(got, expected, ["ticker", "model"], rel=1e-9)


def _staged_quotes(sf01):
    """A folder without deliveries, and what arrives before each of three runs.

    Some lines come before their file is listed, some with it and some after it, a few files'
    lines come in two parts, and one piece of either table is sent twice.
    """
    folder, files = _staged(sf01, "quote_files", "delivered_at", ["daily_bars"])
    lines = pq.read_table(os.path.join(sf01, "quote_lines.parquet"))
    own = os.path.join(folder, "quote_lines.parquet")
    pq.write_table(lines.slice(0, 0), own)
    os.utime(own, (1_600_000_000, 1_600_000_000))
    part = pc.if_else(pc.equal(pc.bit_wise_and(lines["file_id"], 7), 3), pc.cast(pc.bit_wise_and(lines["line_no"], 1), "int64"),
                      pc.bit_wise_and(lines["file_id"], 3))
    lines = [lines.filter(pc.equal(part, i)) for i in range(4)]
    runs = [([files[0], files[1]], lines[:1]), ([files[2]], [lines[1], lines[1], lines[2]]), (files[3:], lines[3:])]
    return folder, runs


def _arrive(folder, run, i):
    for k, part in enumerate(run[0]):
        _write_piece(part, folder, "quote_files", 10 * i + k)
    for k, part in enumerate(run[1]):
        _write_piece(part, folder, "quote_lines", 10 * i + k)


def test_replayed_batch_is_not_written_twice(spark, sf01):
    from barwise.streaming.commits import BatchCommitter
    root = tempfile.mkdtemp(prefix="run-commit-")
    c = BatchCommitter(spark, root)
    df = spark.createDataFrame([(1,)], "x int")
    assert c.write(0, {"t": df}) is True
    assert c.write(0, {"t": df}) is False
    assert c.read("t", "x int").count() == 1


def test_a_batch_writes_few_files_per_bucket(spark):
    rows = spark.range(4000).selectExpr("concat('t', id % 50) AS ticker", "date_add(DATE'2020-01-01', CAST(id AS int)) AS trade_date")
    tasks = (quote_ingest.bucketed(rows.repartition(40)).withColumn("task", F.spark_partition_id())
             .groupBy("bucket").agg(F.count_distinct("task").alias("n")).collect())
    assert max(r["n"] for r in tasks) <= quote_ingest.FILES_PER_BUCKET


def test_all_that_has_arrived_is_one_batch(spark, sf01):
    folder, runs = _staged_quotes(sf01)
    root = tempfile.mkdtemp(prefix="run-batch-")
    for i, run in enumerate(runs):
        _arrive(folder, run, i)
    streams.run_quote_ingest(spark, folder, root)
    assert quote_ingest.BatchCommitter(spark, f"{root}/ingest").commits().count() == 1


def test_a_run_scores_each_model_once(spark, sf01):
    folder, parts = _staged(sf01, "forecasts", "made_at", ["daily_bars"])
    for i, part in enumerate(parts):
        _write_piece(part, folder, "forecasts", i)
    root = tempfile.mkdtemp(prefix="run-once-")
    streams.run_forecast_scoring(spark, folder, root)
    assert spark.read.parquet(f"{root}/scores").agg(F.max("version")).first()[0] == 1
