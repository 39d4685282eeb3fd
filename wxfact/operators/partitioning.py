"""How tables are joined and kept between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shuffled(df: DataFrame) -> DataFrame:
    """Mark ``df`` as a side that must be joined by shuffle sort-merge, never broadcast.

    Spark sizes an exploded table by its input, so one nested document per row
    can look small to the planner while it expands to far more data than a
    broadcast can hold. Sides whose size grows with the data get this hint.
    """
    return df.hint("merge")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used for staged tables that several later steps read: each parsing and
    zone expression is then evaluated once per row, and the saved rows survive
    the loss of an executor (unlike a local checkpoint or a cache).
    """
    return df.checkpoint(eager=True)
