"""Reliable checkpoints for cutting long lineages.

The checkpoint folder is the one the cluster names in ``spark.checkpoint.dir``
(a shared file system). Only a local-mode session without that setting gets a
private temporary folder, since there every task runs on the same machine.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="ordertide-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def lasting_dir(spark: SparkSession) -> str:
    """A folder for state and output that later sessions find again.

    Spark gives every session its own folder inside ``spark.checkpoint.dir``;
    this is the configured folder itself. Without that setting nothing outlives the session.
    """
    own = checkpoint_dir(spark)
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir") or own


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query planned and run inside as soon as it ends.

    Otherwise they stay until the JVM collects its garbage. Jobs of many small
    steps would fill the disk with them: every task of every step leaves three files.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return it with a fresh lineage."""
    checkpoint_dir(df.sparkSession)
    with shuffle_files_removed(df.sparkSession):
        return df.select("*").checkpoint(eager=True)  # planned anew, since the setting is read when a query is planned
