"""Where jobs keep their checkpoints, written tables and models.

On a cluster the session names a shared folder in ``spark.checkpoint.dir``; every
run takes a fresh sub-folder of it.  Only a local session (one machine) that names
none gets a new temporary folder, which then becomes its checkpoint folder; on a
cluster the executors could not see each other's files there, so that is an error.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def require_shared_folder(master: str | None) -> None:
    """Raises unless ``master`` runs everything on this machine, where a temporary folder is shared by all tasks."""
    if not re.fullmatch(r"local(\[[^\]]*\])?", master or ""):
        raise ValueError(
            f"{CHECKPOINT_CONF} is not set: on a cluster it must name a folder that the driver and all executors share"
        )


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; for a local session without one, a new temporary folder.

    The folder is also made the context's checkpoint directory, for
    ``DataFrame.checkpoint``.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a session without a SparkContext (Spark Connect)
        sc = None
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root and sc is not None:
        root = sc.getConf().get(CHECKPOINT_CONF, None)
        current = sc.getCheckpointDir()
        # The context puts its checkpoints in a sub-folder of the configured one.
        if not root and current:
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        require_shared_folder(sc.master if sc is not None else None)
        root = tempfile.mkdtemp(prefix="posturelab-")
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once as Parquet under the session's checkpoint folder and returns a frame reading it.

    Used where a plan needs the same intermediate rows more than once.  The lineage is
    cut, so the costly upstream work runs once; lost executors recover from the written
    files; and later readers scan only the columns they need.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
