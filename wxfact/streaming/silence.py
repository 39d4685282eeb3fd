"""Alerts for stations that stop delivering data.

Each micro-batch moves a clock, the latest landing time so far, past the stations'
last signs of life. State and events of a batch are written under the batch's
number and read only from earlier ones, so a batch that runs again after a stop
writes the same rows in the same place, and each alert is there once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxfact.streaming.batches import read_batches, write_batch
from wxfact.streaming.landings import read_landing_stream

STATE = "station_id long, last_landing timestamp, clock timestamp, batch long"
EVENTS = "station_id long, last_landing timestamp, alert_at timestamp, resumed_at timestamp, batch long"


def watch_batch(landings: DataFrame, batch: int, out: str, days: int) -> None:
    """Note silences that begin or end with the landings of one batch.

    The row without a station in the state keeps the clock, which landings without
    lines move too.
    """
    spark = landings.sparkSession
    state = read_batches(spark, STATE, f"{out}/state").where(F.col("batch") < batch)
    state = state.where(F.col("batch") == state.agg(F.max("batch")).scalar()).drop("batch")
    limit = F.make_dt_interval(days=F.lit(days))
    clock = landings.select(F.col("landed_at").alias("clock")).union(state.select("clock")).agg(F.max("clock")).first()[0]
    before = state.agg(F.max("clock")).first()[0]
    if clock is None:
        return
    seen = landings.where(F.size("lines") > 0).select("station_id", F.col("landed_at").alias("last_landing"))
    signs = seen.unionByName(state.select("station_id", "last_landing")).dropna().distinct()
    following = F.lead("last_landing").over(Window.partitionBy("station_id").orderBy("last_landing"))
    signs = signs.select("*", (F.col("last_landing") + limit).alias("alert_at"), following.alias("resumed_at")).checkpoint(eager=True)
    # Silent when more than the limit has passed: until the next sign of life, or until now.
    silent = signs.where(F.coalesce("resumed_at", F.lit(clock)) > F.col("alert_at"))
    told = F.lit(False) if before is None else F.col("alert_at") < F.lit(before)
    write_batch(silent.where(F.col("resumed_at").isNotNull() | ~told), f"{out}/events", batch)
    last = signs.where("resumed_at is null").select("station_id", "last_landing")
    none = spark.range(1).select(F.lit(None).cast("long").alias("station_id"), F.lit(None).cast("timestamp").alias("last_landing"))
    write_batch(last.unionByName(none).withColumn("clock", F.lit(clock)), f"{out}/state", batch)


def stream_silence_alerts(
    spark: SparkSession, feed: str, out: str, checkpoint: str, days: int = 40, max_files: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Watch arriving landings; ``out/events`` gets a row when a station has been silent for ``days``, and one when it resumes."""

    def watch(landings: DataFrame, batch: int) -> None:
        watch_batch(landings, batch, out, days)

    writer = read_landing_stream(spark, feed, max_files).writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_silences(spark: SparkSession, out: str) -> DataFrame:
    """One row per silence so far; ``resumed_at`` is null while it lasts."""
    events = read_batches(spark, EVENTS, f"{out}/events")
    return events.groupBy("station_id", "last_landing", "alert_at").agg(F.max("resumed_at").alias("resumed_at"))
