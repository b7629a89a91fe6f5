"""Kafka records: read from Kafka itself or from files holding Kafka's row shape.

Both forms yield Spark's Kafka source row (``key, value, topic, partition,
offset, timestamp, timestampType``), so everything downstream is the same. Topic
selection is pushed down: ``subscribe``/``subscribePattern`` for Kafka, a
``topic`` predicate on the Parquet scan for files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.payloads import utf8_text
from telemetra.sources.files import read_parquet, stream_parquet
from telemetra.sources.schemas import KAFKA_RECORD_SCHEMA

DEVICE_ROUTE_PREFIX = "k_data"  # Kafka topics the bridge writes for ``data/...`` paths


def topic_predicate(topics: Iterable[str] | None = None, prefix: str | None = None,
                    exclude: Iterable[str] | None = None) -> Column:
    """Which Kafka topics to keep: a set of names, a name prefix, or both."""
    cond = F.lit(True)
    if topics is not None:
        cond = cond & F.col("topic").isin(list(topics))
    if prefix is not None:
        cond = cond & F.col("topic").startswith(prefix)
    if exclude:
        cond = cond & ~F.col("topic").isin(list(exclude))
    return cond


def read_records(spark: SparkSession, path: str, topics: Iterable[str] | None = None,
                 prefix: str | None = None, exclude: Iterable[str] | None = None) -> DataFrame:
    """Kafka-shaped records from Parquet, restricted to the chosen topics."""
    df = read_parquet(spark, path, KAFKA_RECORD_SCHEMA)
    if topics is None and prefix is None and not exclude:
        return df
    return df.where(topic_predicate(topics, prefix, exclude))


def stream_records(spark: SparkSession, path: str, topics: Iterable[str] | None = None,
                   prefix: str | None = None, exclude: Iterable[str] | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Kafka-shaped records from a folder of Parquet files, as a stream."""
    df = stream_parquet(spark, path, KAFKA_RECORD_SCHEMA, max_files_per_trigger)
    if topics is None and prefix is None and not exclude:
        return df
    return df.where(topic_predicate(topics, prefix, exclude))


def kafka_reader_options(bootstrap_servers: str, topics: Iterable[str] | None = None,
                         pattern: str | None = None, starting_offsets: str = "latest",
                         group_id_prefix: str | None = None,
                         min_partitions: int | None = None) -> dict[str, str]:
    """Options for Spark's Kafka source.

    ``starting_offsets="latest"`` reads only records produced after the first
    start; a restarted streaming query resumes from its checkpointed offsets,
    not from the consumer group.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "startingOffsets": starting_offsets}
    if topics is not None:
        opts["subscribe"] = ",".join(topics)
    elif pattern is not None:
        opts["subscribePattern"] = pattern
    else:
        raise ValueError("name topics or a topic pattern")
    if group_id_prefix:
        opts["groupIdPrefix"] = group_id_prefix
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def read_kafka(spark: SparkSession, options: dict[str, str], streaming: bool = True) -> DataFrame:
    """Records from a live Kafka cluster (needs the Spark Kafka connector)."""
    reader = spark.readStream if streaming else spark.read
    return reader.format("kafka").options(**options).load()


def raw_text(records: DataFrame) -> DataFrame:
    """Record values as text, with no schema.

    Records whose value is NULL or not valid UTF-8 cannot be read as text and are
    skipped, as a consumer that logs and skips bad records does.
    """
    return (records
            .select(F.col("topic").alias("kafka_topic"), "partition", "offset",
                    utf8_text("value").alias("text"))
            .where(F.col("text").isNotNull()))
