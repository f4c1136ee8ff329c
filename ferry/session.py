"""Session helpers: a tuned SparkSession and the shared folders jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_WORK_CONF = "spark.ferry.workDir"


def build_session(master: str | None = None, app: str = "ferry", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI.

    ``master`` and ``shuffle_partitions`` are set only when given, so a submitted job keeps the cluster's own.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. In local mode, where every task sees the same disk,
    a fresh folder is created and registered when the setting is missing.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="ferry-checkpoint-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession) -> str:
    """Root folder for tables and files the jobs write (``spark.ferry.workDir``, else the shared folder)."""
    path = spark.conf.get(_WORK_CONF, None)
    if path:
        return path
    return os.path.join(shared_dir(spark), "ferry-work")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path that no earlier run has used, under the work folder."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once into the shared checkpoint folder and cut its lineage.

    Later uses read the stored rows, so nondeterministic columns (generated keys) stay fixed and
    iterative jobs keep short plans. The stored copy survives the loss of an executor.
    """
    shared_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    # Fresh column identities, so several stored pieces of one plan can be combined safely.
    return stored.toDF(*stored.columns)
