"""Where jobs write tables and streaming progress.

Jobs write under the session's shared checkpoint folder (``spark.checkpoint.dir``), which a
cluster points at storage every executor can reach. Callers may pass their own folder instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails clearly when the session has none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables need a shared folder"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A folder for one job's tables: ``out_dir`` if given, else under the checkpoint folder."""
    base = out_dir.rstrip("/") if out_dir else f"{checkpoint_root(spark)}/pawprint"
    return f"{base}/{name}"


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder, for one run's scratch output."""
    return f"{checkpoint_root(spark)}/pawprint-runs/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """``df`` computed once and saved to the checkpoint folder, cutting its lineage.

    Used for small aggregated tables that several later steps read; without a checkpoint
    folder the plan is returned unchanged (recomputed by each reader, same result).
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        return df
    return df.checkpoint(eager=True)
