"""Exactly-once output for foreachBatch sinks.

Structured Streaming replays a micro-batch after a failure or restart, so a
foreachBatch writer must tolerate seeing the same batch_id twice. Each
attempt writes into its own folder, `<table>/batch=<id>-<attempt>`, and only
then records a commit marker `<out>/_commits/<id>` naming the attempt. A
replayed batch whose marker exists is skipped; an attempt that died before
its marker is simply never read. Readers join the data with the markers, so
nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


class BatchCommitter:
    """Writes a micro-batch's tables once per batch_id, whatever the replays."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def marker(self, batch_id: int) -> str:
        return f"{self.root}/_commits/{batch_id:020d}.json"

    def committed(self, batch_id: int) -> bool:
        return path_exists(self.spark, self.marker(batch_id))

    def write(self, batch_id: int, tables: dict[str, DataFrame],
              partition_by: dict[str, list[str]] | None = None) -> bool:
        """Write every table for this batch and commit; False if it was already committed.

        partition_by names, per table, columns to lay the batch's files out
        by, so readers that filter on them skip the other folders.
        """
        if self.committed(batch_id):
            return False
        attempt = uuid.uuid4().hex
        tag = f"{batch_id:020d}-{attempt}"
        for name, df in tables.items():
            writer = df.write.mode("errorifexists")
            cols = (partition_by or {}).get(name)
            if cols:
                writer = writer.partitionBy(*cols)
            writer.parquet(f"{self.root}/{name}/batch={tag}")
        _write_text(self.spark, self.marker(batch_id), json.dumps({"batch": tag, "batch_id": batch_id}))
        return True

    def commits(self) -> DataFrame:
        """(batch, batch_id) of every committed batch."""
        path = f"{self.root}/_commits"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], "batch string, batch_id bigint")
        return self.spark.read.schema("batch string, batch_id bigint").json(path)

    def read(self, name: str, schema: str) -> DataFrame:
        """All committed rows of a table, with the batch_id that wrote them."""
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("bigint"))
        data = self.spark.read.schema(f"{schema}, batch string").option("basePath", path).parquet(path)
        return data.join(self.commits(), "batch").drop("batch")
