"""Where jobs write the tables they materialise.

Jobs that must persist a result (the prepared panel, fitted forests, the
merged bar panel) write it under the shared folder the cluster names in
``spark.checkpoint.dir``. Writing and reading back also cuts the lineage, so a
lost executor recomputes from the written table instead of from raw input.
Every write goes to a fresh folder, so nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint directory.

    On a cluster the setting must name a shared folder. Only a local-mode
    session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="barwise-local-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one written table."""
    return f"{table_root(spark)}/barwise-tables/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write df as Parquet to a new folder and return the table read back."""
    spark = df.sparkSession
    target = path or new_table_path(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Operators that run pandas functions on executors need the package there.
    When it is not installed on the cluster, a zip of it is sent with
    SparkContext.addPyFile.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import os
    import zipfile

    import barwise

    pkg_dir = os.path.dirname(os.path.abspath(barwise.__file__))
    root = os.path.dirname(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="barwise-pkg-"), "barwise.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    _SHIPPED.add(app)


# CPU-heavy Python tasks per core; such steps are small in bytes, so the
# adaptive planner would otherwise merge them into a handful of tasks.
TASKS_PER_CORE = 4


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition df by keys over an explicit task count for CPU-heavy per-key work.

    An explicit count is kept by adaptive execution, so a step whose input
    is small in bytes but slow per row still runs on every core. A grouped
    operation on the same keys reuses this partitioning.
    """
    spark = df.sparkSession
    parts = max(spark.sparkContext.defaultParallelism * TASKS_PER_CORE,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(parts, *keys)
