"""Where jobs keep intermediate and output data.

Jobs that store datasets or cut lineage write under the shared folder that
the cluster names in ``spark.checkpoint.dir``.  The library only reads that
setting; it never changes the session's configuration.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class WorkDirMissing(RuntimeError):
    """The session names no shared checkpoint folder."""


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        raise WorkDirMissing(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach"
        )
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/apflow/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written under the shared folder and read back, so that the planner knows its real size."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
