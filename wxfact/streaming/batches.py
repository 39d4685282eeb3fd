"""Tables that a stream writes batch by batch.

Rows lie under the number of the batch that wrote them. A batch that runs again
after a stop replaces its own rows, so each is there once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch: int, *parts: str) -> None:
    """Write the rows of one batch, in folders by ``parts`` below its number."""
    numbered = df.withColumn("batch", F.lit(batch).cast("long"))
    numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch", *parts).parquet(path)


def read_batches(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """The rows of all batches so far, none if there was no batch yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
