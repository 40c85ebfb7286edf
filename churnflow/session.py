"""Spark session helpers and the shared work folder.

Jobs that write intermediate or durable output (ingested tables, the master table,
saved models, streaming checkpoints) put it under the folder named by the session's
``spark.checkpoint.dir``.  On a cluster that setting must point at storage every
executor can reach (HDFS, S3, ...); the library never falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "churnflow", master: str | None = None,
                  shuffle_partitions: int | None = None, ui: bool = False) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at run
    time, and splits skewed join partitions (one shared demo account holds about a
    tenth of all listening rows).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "true" if ui else "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.parquet.compression.codec", "zstd"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for work output: the session's ``spark.checkpoint.dir``.

    Also registers it as the RDD checkpoint folder so ``DataFrame.checkpoint()`` and
    the tree learner's ``checkpointInterval`` work.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the shared folder.

    Without ``run_id`` every call gets a fresh folder, so concurrent or repeated runs
    never see each other's files.
    """
    return f"{shared_dir(spark)}/churnflow/{job}/{run_id or uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder that stays the same between runs (model store, run history, ...)."""
    tail = "/".join(p.strip("/") for p in parts if p)
    return f"{shared_dir(spark)}/churnflow/{job}" + (f"/{tail}" if tail else "")
