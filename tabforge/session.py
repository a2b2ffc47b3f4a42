"""Session-level helpers shared by jobs.

Jobs never change session settings; they only read them.  The one setting a
job needs is a shared folder for checkpoints and staging tables, which the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: writing staging data to a
    machine-local folder would not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared folder for one run's staging data."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A session beside the given one, with its settings, in which ``SUB_DATE`` and ``sub_date`` are two columns."""
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if own.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set("spark.sql.caseSensitive", "true")
    return own


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materialise ``df`` in the shared folder.

    Used before iterative work (model training rounds) so a lost executor
    recomputes from the checkpoint rather than the whole lineage.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)
