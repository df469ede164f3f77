"""Session helpers: where jobs keep the tables they write.

Jobs that persist results (snapshots, quarantines, current tables, stream
checkpoints) write under the cluster's shared checkpoint folder, which the
session names in ``spark.checkpoint.dir``.  Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write under.

    Taken from the SparkContext's checkpoint directory, or from
    ``spark.checkpoint.dir`` when the context has not resolved one yet.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        conf = sc.getConf().get("spark.checkpoint.dir", None)
        if conf:
            sc.setCheckpointDir(conf)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir for the session"
        )
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A location under :func:`work_root`."""
    return os.path.join(work_root(spark), *parts)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder, so a lost executor
    does not force recomputing its whole lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
