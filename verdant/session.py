"""Where jobs keep the tables they write between steps.

Jobs that must persist intermediate tables (splits, profiles, bundles,
evaluation results, stream checkpoints) write them under the folder the
cluster names in ``spark.checkpoint.dir``.  Each run takes a fresh sub-folder,
so runs never overwrite or remove each other's files.  Only a local session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder: jobs write intermediate tables there"
            )
        root = tempfile.mkdtemp(prefix="verdant-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root for one run of one job."""
    return f"{work_root(spark)}/verdant/{name}-{uuid.uuid4().hex}"


def checkpointed(df, spark: SparkSession):
    """Cut lineage by writing ``df`` as a Parquet table under the shared folder.

    The table survives the loss of any executor (unlike a cached or local
    checkpoint), and Parquet is columnar, so later steps read only the
    columns they use.
    """
    path = run_folder(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)
