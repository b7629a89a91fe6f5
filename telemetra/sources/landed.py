"""Landed device messages: MQTT messages copied to storage by a landing writer.

A live MQTT client is a single-machine loop; at scale the broker's messages are
landed in files (or a Kafka topic) and scanned in parallel. This module gives the
device-message view ``(topic, payload, ts)`` of that landing, batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.sources.files import read_parquet, stream_parquet, table_path
from telemetra.sources.schemas import LANDED_SCHEMA


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """All landed rows, read with the declared landing schema."""
    return read_parquet(spark, path, LANDED_SCHEMA)


def stream_landed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed rows as a stream; new files are picked up as they arrive."""
    return stream_parquet(spark, path, LANDED_SCHEMA, max_files_per_trigger)


def device_messages(landed: DataFrame) -> DataFrame:
    """The device-message view: path, raw payload bytes and arrival time."""
    return landed.select("topic", "payload", F.col("arrived_at").alias("ts"))


def landed_message_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row as ``(topic, payload, ts)``, nothing parsed or dropped."""
    return device_messages(read_landed(spark, table_path(tables_dir, "mqtt_messages")))
