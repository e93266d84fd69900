"""Where a build stores its tables and streaming progress.

Stored tables and stream checkpoints must live on storage every executor
shares. The session names it in ``spark.checkpoint.dir``; a local session
without that setting falls back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (set one for local runs if missing)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="venuegrid-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of ``purpose``."""
    return f"{shared_root(spark)}/venuegrid/{purpose}/{uuid.uuid4().hex}"


def materialize(df, spark: SparkSession | None = None, purpose: str = "stage"):
    """Write ``df`` once as Parquet under the shared root and read it back.

    A written table cuts the lineage (a lost executor recomputes only the
    step that reads it), is computed by a single job, and later reads get
    column pruning and vectorised scans.
    """
    spark = spark or df.sparkSession
    path = new_run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
