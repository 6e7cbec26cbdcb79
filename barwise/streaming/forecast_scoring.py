"""Forecast accuracy kept current as predictions and revisions stream in.

Submissions stream in, joined to the static panel of positive closes (a
submission for a day without one can never be scored). State is kept per
(ticker, model): the winning submission for each target day, where a later
made_at, then a larger forecast_id, wins. State per key is bounded by the
number of target days. Each update re-scores only the keys it touched and
appends their metrics with a rising version to a Parquet file sink, which
together with the checkpoint gives exactly-once output across restarts. The
current table keeps the latest version of each key.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from barwise.session import ship_package

OUTPUT_SCHEMA = ("ticker string, model string, n bigint, mae double, rmse double, mape double, "
                 "direction_accuracy double, version bigint")
STATE_SCHEMA = "payload string"


def score_rows(actual: np.ndarray, prediction: np.ndarray) -> tuple[int, float, float, float, float]:
    """n, MAE, RMSE, MAPE and direction accuracy of predictions in date order."""
    err = actual - prediction
    n = len(actual)
    with np.errstate(divide="ignore", invalid="ignore"):
        pct = np.abs(err / actual)
    pct = pct[np.isfinite(pct)]
    mape = 100.0 * float(pct.mean()) if len(pct) else math.nan
    if n > 1:
        prev = actual[:-1]
        hits = np.sign(actual[1:] - prev) == np.sign(prediction[1:] - prev)
        direction = 100.0 * float(hits.mean())
    else:
        direction = 0.0
    return n, float(np.abs(err).mean()), float(math.sqrt((err * err).mean())), mape, direction


def _update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    ticker, model = key
    cur = json.loads(state.get[0]) if state.exists else {"version": 0, "rows": {}}
    rows = cur["rows"]
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            day = str(r.target_date)
            rank = [str(r.made_key), int(r.forecast_id)]
            old = rows.get(day)
            if old is None or rank > old[:2]:
                pred = None if r.prediction is None or (isinstance(r.prediction, float) and math.isnan(r.prediction)) \
                    else float(r.prediction)
                rows[day] = rank + [pred, float(r.actual)]
    cur["version"] += 1
    state.update((json.dumps(cur),))
    scored = sorted((d, v[3], v[2]) for d, v in rows.items() if v[2] is not None)
    if scored:
        actual = np.array([s[1] for s in scored])
        pred = np.array([s[2] for s in scored])
        n, mae, rmse, mape, direction = score_rows(actual, pred)
    else:
        n, mae, rmse, mape, direction = 0, None, None, None, None
    yield pd.DataFrame([{"ticker": ticker, "model": model, "n": n, "mae": mae, "rmse": rmse,
                         "mape": mape, "direction_accuracy": direction, "version": cur["version"]}])


def start_forecast_scoring(forecast_stream: DataFrame, closes: DataFrame, out_path: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the scoring stream. closes holds (ticker, date, actual), one row per key."""
    ship_package(forecast_stream.sparkSession)
    joined = (forecast_stream
              .withColumn("made_key", F.date_format("made_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
              .join(closes.withColumnRenamed("date", "target_date"), ["ticker", "target_date"])
              .select("ticker", "model", "target_date", "forecast_id", "made_key", "prediction", "actual"))
    scored = joined.groupBy("ticker", "model").applyInPandasWithState(
        _update, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    writer = (scored.writeStream.format("parquet").outputMode("append")
                    .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out_path)


def current_scores(spark: SparkSession, out_path: str) -> DataFrame:
    """Latest metrics of every (ticker, model) that has at least one scored prediction."""
    data = spark.read.schema(OUTPUT_SCHEMA).parquet(out_path)
    w = Window.partitionBy("ticker", "model").orderBy(F.col("version").desc())
    latest = data.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return (latest.filter(F.col("n") > 0)
                  .select("ticker", "model", "n", "mae", "rmse", "mape", "direction_accuracy"))
