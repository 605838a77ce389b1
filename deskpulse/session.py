"""Session settings and shared work folders.

Jobs never create their own session: they take the caller's.  ``build_session``
is a convenience for command-line use and tests.  Folders that jobs write to
(streaming checkpoints, stored outputs without an explicit path) live under the
cluster-wide ``spark.checkpoint.dir`` so that any executor can reach them and a
lost executor never takes the only copy of a result with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "deskpulse", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffles at run
    time; its skew-join handling splits a hot key's partition (for example a
    shared queue agent holding a third of all tickets) over several tasks.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # Streaming state (seen update ids, per-ticket values, export
        # lines) can outgrow executor memory; RocksDB keeps it on local disk
        # and snapshots it to the checkpoint folder.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local default would break
    on a cluster, so the caller must configure one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for job state")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints into the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/deskpulse/{job}/{uuid.uuid4().hex}"


def output_dir(spark: SparkSession, job: str) -> str:
    """Where ``job`` stores its results: ``<spark.deskpulse.output.dir>/<job>``, or a fresh folder without that setting.

    With the setting a job that runs again replaces its earlier results, and a
    stream resumes where it stopped.
    """
    root = spark.conf.get("spark.deskpulse.output.dir", None)
    return f"{root.rstrip('/')}/{job}" if root else new_work_dir(spark, job)
