"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Days and hours in every report are UTC calendar units.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # A solar document may repeat an hour key; keep the last value instead of failing.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # Clean CSVs lie in a folder for each source. By default Spark lists them in up to 10,000 tasks, which takes far longer than the listing.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the operators assume and return the session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "wxfact", **conf: str) -> SparkSession:
    """Create or reuse a session with adaptive execution and the required settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    for key, value in {**REQUIRED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that must cut lineage or stage intermediate tables write below it, so
    the data survives the loss of any executor.
    """
    try:
        directory = spark.sparkContext.getCheckpointDir()
    except Exception:
        directory = None  # a remote session: read the setting instead
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return directory.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/wxfact/{name}-{uuid.uuid4().hex[:12]}"
