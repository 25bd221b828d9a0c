"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables (catalog, grants, code lists) stay far below this many rows;
# anything larger is left to the planner and AQE instead of being broadcast.
DIMENSION_ROW_LIMIT = 200_000

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Jobs write snapshots, sinks and stream checkpoints below it. A local
    session without the setting (tests, a laptop) gets a fresh private folder;
    a cluster without it is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for job output")
        folder = tempfile.mkdtemp(prefix="servq-")
        spark.conf.set(CHECKPOINT_CONF, folder)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd-checkpoints"))
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` under the work folder."""
    return os.path.join(work_dir(spark), job, uuid.uuid4().hex)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the work folder and read it back.

    Several later steps can then read it without computing it again, and a lost
    executor costs a re-read.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# Small tables gathered once and re-created on the driver stay below this size.
LOCAL_ROW_LIMIT = 50_000


def broadcast_if_small(df: DataFrame, limit: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Broadcast `df` only after checking it holds at most `limit` rows."""
    rows = df.limit(limit + 1).count()
    return F.broadcast(df) if rows <= limit else df


def small_table(df: DataFrame, limit: int = LOCAL_ROW_LIMIT) -> DataFrame:
    """Compute a small derived table once and keep it as a broadcastable local table.

    The rows are gathered only after checking there are at most `limit` of
    them (a broadcast gathers them on the driver anyway); later plans then
    reuse the result instead of recomputing its lineage. A larger table is
    returned unchanged and joined the distributed way.
    """
    # The limit sits inside the plan (not at its root), so Spark runs one job
    # over all partitions instead of scanning them a few at a time.
    rows = df.limit(limit + 1).repartition(1).collect()
    if len(rows) > limit:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
