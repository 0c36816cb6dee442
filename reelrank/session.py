"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "reelrank", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect.

    On a cluster the master and resources come from spark-submit; pass
    ``master`` only for local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of this session, shared by all its machines.

    Uses the folder already set on the SparkContext, else the
    ``spark.checkpoint.dir`` setting. Only a session that runs in one process
    (``local[...]``) may do without: it gets a temporary folder.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and re.fullmatch(r"local(\[.*\])?", sc.master):
            folder = tempfile.mkdtemp(prefix="reelrank-")
        if not folder:
            raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared location")
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used by iterative jobs so that a lost executor recomputes from the last
    checkpoint instead of from the first iteration.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, for plans in which two branches must see the very same rows."""
    return cut_lineage(df)
