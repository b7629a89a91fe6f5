"""File sinks: Kafka-shaped records in route folders, and committed table versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROUTED_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("kafka_topic", T.StringType()),
])


def write_routed(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``kafka_topic, key, value`` records into one folder per route.

    Each task writes its rows' routes directly; no shuffle is added.
    """
    records.select("key", "value", "kafka_topic").write.mode(mode).partitionBy("kafka_topic").parquet(path)


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """What a route-folder sink holds: ``kafka_topic, key, value``."""
    return spark.read.schema(ROUTED_SCHEMA).parquet(path).select("kafka_topic", "key", "value")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write a new table version as Parquet (the folder appears whole when the job commits)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
