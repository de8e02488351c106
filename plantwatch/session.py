"""Session set-up, the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Recommended settings for the jobs: adaptive execution (coalescing and skew
# splitting), UTC session time, Arrow for the pandas-backed stream state, and
# RocksDB for streaming state (replayed-copy ids, per-sensor windows), which
# keeps large state off the JVM heap.  Outputs are append-only; nothing relies
# on overwriting.  Checkpoints a session made are removed by Spark once nothing
# refers to them.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "plantwatch", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint directory) as the
    cluster names it.  When neither is set, a folder under the warehouse, which
    every executor reaches too, becomes the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(f"{warehouse.rstrip('/')}/_plantwatch_work")
        root = spark.sparkContext.getCheckpointDir()
    return root


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root for one run of a job."""
    root = work_root(spark)
    path = f"{root.rstrip('/')}/plantwatch/{name}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def job_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table of its own in a new job folder, and read back."""
    path = f"{job_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    The count runs on the (small) side only.  Beyond the bound the frame is
    returned as is and Spark plans a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def broadcast_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Materialise a derived small table once and broadcast it if its size allows.

    The table (per-type bounds, quartiles and the like) is checkpointed to the
    shared checkpoint folder, so it is computed once however often it is used;
    its row count is then checked against ``max_rows``.  Beyond the bound the
    checkpointed table is returned unhinted and Spark plans a shuffle join.
    """
    work_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    return bounded_broadcast(df, max_rows)


_SHIPPED_FLAG = "plantwatch.pyfiles.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for pandas-backed state).

    Zips the installed package once per session and registers it with
    ``addPyFile``; Spark distributes it to every executor.  Clusters that
    install the package on all nodes can skip this by setting the flag
    ``plantwatch.pyfiles.shipped`` to true.
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    pkg = Path(__file__).resolve().parent
    out = Path(tempfile.mkdtemp(prefix="plantwatch-pyfiles-")) / "plantwatch.zip"
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for f in pkg.rglob("*"):
            if f.is_file() and "__pycache__" not in f.parts:
                z.write(f, f.relative_to(pkg.parent))
    spark.sparkContext.addPyFile(str(out))
    spark.conf.set(_SHIPPED_FLAG, "true")
