"""Session helpers: the shared work folder and sizing knobs.

Jobs that must cut lineage or publish intermediate tables write under the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that folder
is shared storage (HDFS, object store); a machine-local temporary folder would
be lost with the executor that wrote it. Only a local-mode session without the
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "so that checkpoints and staged tables survive executor loss"
            )
        configured = tempfile.mkdtemp(prefix="encore-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back: several uses then share one computation."""
    df.write.parquet(path := fresh_dir(df.sparkSession, label))
    return df.sparkSession.read.parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, used to size range buckets and blocks."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
