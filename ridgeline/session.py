"""Session helpers shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.functions import broadcast

LOCAL_SCRATCH = "ridgeline.local.scratch"
BROADCAST_ROWS = 2_000_000


def pin_utc(spark: SparkSession) -> SparkSession:
    """Run the job's date and hour arithmetic in UTC.

    All business dates in this library are UTC calendar dates; pinning the
    session zone keeps `to_date`, `hour` and friends consistent whatever zone
    the cluster was started with.
    """
    if spark.conf.get("spark.sql.session.timeZone") not in ("UTC", "Etc/UTC"):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and job state.

    ``spark.checkpoint.dir``, else the folder given to ``setCheckpointDir``.
    Without either, a local session gets a temporary folder of its own; on a
    cluster that would be a folder that executors can't see, so it is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(LOCAL_SCRATCH, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="ridgeline-ckpt-")
        spark.conf.set(LOCAL_SCRATCH, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "ridgeline",
                  driver_memory: str = "6g") -> SparkSession:
    """Session for local runs and tests; clusters pass their own session."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def lake_root(spark: SparkSession) -> str:
    """Root folder of the bronze/silver/gold tables the jobs publish.

    ``ridgeline.lake.dir`` when set on the session, else a ``lake`` folder in
    the shared checkpoint folder.
    """
    root = spark.conf.get("ridgeline.lake.dir", None)
    if not root:
        root = os.path.join(checkpoint_root(spark), "lake")
    return root


def materialize(df, name: str):
    """Write ``df`` to a fresh table in the shared checkpoint folder and read it back.

    Cuts the lineage of a result that several later steps reuse: each reuse
    scans the written files instead of recomputing (and re-planning) the
    whole upstream plan, and a lost executor recomputes from the files.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_small(df, name: str, most: int = BROADCAST_ROWS):
    """``df`` written as by :func:`materialize`, and broadcast in joins when it has at most ``most`` rows.

    For keys that are usually few: the large side of the join then stays where
    it is, and with many keys the join still gives the same rows.
    """
    stored = materialize(df, name)
    return broadcast(stored) if stored.count() <= most else stored


@contextmanager
def temporary_table(df, name: str):
    """``df`` written and read back as by :func:`materialize`, for use within a ``with`` block.

    The files are deleted when the block ends.  After an error they stay, as
    they may hold the only complete copy of the rows.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    yield spark.read.parquet(path)
    own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(own, True)
