"""Where jobs keep intermediate tables, checkpoints and outputs they create themselves.

On a cluster, ``spark.checkpoint.dir`` must name a folder every executor can reach (HDFS, an
object store); all scratch folders are created below it. Only a local-mode session without the
setting gets a fresh local folder, so tests and single-machine runs work unconfigured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting one only for local mode."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors before running this job"
            )
        root = tempfile.mkdtemp(prefix="tastegraph-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def hadoop_path(spark: SparkSession, path: str):
    """``(file system, path)`` of Hadoop for ``path``, resolved as Spark's readers and writers do."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path below the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/{purpose}/{uuid.uuid4().hex}"
