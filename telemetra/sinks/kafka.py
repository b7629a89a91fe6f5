"""Kafka sinks: routed envelopes and the JSON rollup topic.

Spark's Kafka sink takes ``topic`` (optional when a fixed topic is set), ``key``
and ``value`` columns. Producer settings are passed as ``kafka.*`` options;
``acks=all`` makes every write wait for all in-sync replicas, so a batch only
commits after its records are fully acknowledged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from telemetra.functions.encode import encode_json, json_options

# Columns of the Kafka result table the maxima rollup is published as.
ROLLUP_KAFKA_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("g_data1", T.LongType()),
    T.StructField("g_data2", T.LongType()),
])


def producer_options(bootstrap_servers: str, acks: str = "all", batch_size: int = 16384,
                     linger_ms: int = 10) -> dict[str, str]:
    """Producer options with full acknowledgement and batching."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "kafka.acks": acks,
            "kafka.batch.size": str(batch_size), "kafka.linger.ms": str(linger_ms)}


def rollup_kafka_records(conformed: DataFrame, topic: str) -> DataFrame:
    """Unkeyed JSON records for a conformed rollup: ``kafka_topic, value``."""
    cols = [f.name for f in ROLLUP_KAFKA_SCHEMA.fields]
    return conformed.select(F.lit(topic).alias("kafka_topic"), encode_json(cols).alias("value"))


def read_rollup_records(records: DataFrame) -> DataFrame:
    """The rollup rows in records (``value``) that :func:`rollup_kafka_records` made."""
    row = F.from_json(F.col("value").cast("string"), ROLLUP_KAFKA_SCHEMA, json_options(millis=False))
    return records.select(row.alias("row")).select("row.*")


def routed_frame(records: DataFrame) -> DataFrame:
    """``kafka_topic, key, value`` records as the Kafka sink's ``topic, key, value``."""
    return records.select(F.col("kafka_topic").alias("topic"), "key", "value")


def write_batch(records: DataFrame, options: dict[str, str], topic: str | None = None) -> None:
    """Write a batch DataFrame of ``topic?, key?, value`` to Kafka."""
    writer = records.write.format("kafka").options(**options)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()


def start_stream(records: DataFrame, options: dict[str, str], checkpoint: str,
                 topic: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start a streaming Kafka write; offsets and state live in ``checkpoint``."""
    writer = (records.writeStream.format("kafka").options(**options)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if topic is not None:
        writer = writer.option("topic", topic)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
