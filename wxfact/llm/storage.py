"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from wxfact.session import scratch_path


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below ``spark.checkpoint.dir``.

    A local session without that setting, as in tests, gets a temporary checkpoint
    folder of its own first. On a cluster the setting must be there, as executors
    don't see each other's folders.
    """
    unset = not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None)
    if unset and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wxfact-"))
    return scratch_path(spark, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the written table.

    Cuts the lineage, so later steps neither compute the rows again nor depend
    on the executors that computed them.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
