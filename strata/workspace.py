"""Where jobs keep the tables and checkpoints they write.

Jobs write into the shared folder the cluster names in
``spark.checkpoint.dir`` (it must be visible to every executor).  Each run
takes a fresh, uniquely named sub-folder so concurrent or repeated runs never
collide and nothing has to be cleared first.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder (``DataFrame.checkpoint``
    writes there too).

    Only a ``local`` master without a configured folder gets a private
    temporary folder; on a cluster an unset ``spark.checkpoint.dir`` is an
    error, because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="strata-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the shared root."""
    return f"{shared_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def table_path(sf_dir: str, name: str) -> str:
    """Path of the Parquet file for table ``name`` in an input folder."""
    return os.path.join(sf_dir, f"{name}.parquet")
