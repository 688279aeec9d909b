"""Where jobs keep what they write: tables, stream checkpoints, quarantines.

Everything goes under the folder the cluster names in ``spark.checkpoint.dir``,
which on a cluster is shared storage that survives a lost executor.  Only a
local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="feedlens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; nothing else writes there."""
    return f"{checkpoint_root(spark)}/feedlens/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and continue from that copy.

    For small intermediates (per-user units, daily series) that several steps
    consume: they are computed once instead of rescanning the logs for each
    consumer, and the lineage is cut, so a lost executor recomputes nothing
    upstream."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
