"""The streaming bridge: landed device messages to per-route Kafka records.

The query is stateless (no shuffle); its checkpoint records which landed files
(or Kafka offsets) were processed, so after a stop it resumes where it left off
without losing or re-reading messages. Records go to Kafka (``acks=all``: a
batch commits only after full acknowledgement) or to folders partitioned by
route. Payloads that are not JSON objects go to a quarantine sink.

Landing writers repeat messages, also in later files. ``start_once`` keeps the
sequence numbers it has seen in the state store, so that each message is forwarded
or quarantined once, however often it is landed and wherever the job is stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from telemetra.operators import bridge as B
from telemetra.sinks import kafka as K
from telemetra.sinks.console import start_callback


def bridge_stream(landed: DataFrame, filters: list[str] | None) -> DataFrame:
    """``landing_seq, kafka_topic, key, value`` records for a landed-message stream."""
    return B.bridge_records(landed, filters)


def start_to_folders(landed: DataFrame, filters: list[str] | None, path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append bridge records to ``path``, one folder per route."""
    records = bridge_stream(landed, filters).select("key", "value", "kafka_topic")
    return (records.writeStream.format("parquet").partitionBy("kafka_topic")
            .option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_to_kafka(landed: DataFrame, filters: list[str] | None, bootstrap_servers: str,
                   checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Produce bridge records to their route topics, keyed by route, with full acknowledgement."""
    records = K.routed_frame(bridge_stream(landed, filters))
    return K.start_stream(records, K.producer_options(bootstrap_servers), checkpoint, trigger=trigger)


def start_rejects(landed: DataFrame, path: str, checkpoint: str, filters: list[str] | None = None,
                  trigger: dict | None = None) -> StreamingQuery:
    """Append subscribed payloads the bridge cannot forward, with the reason, to a quarantine folder."""
    subscribed = landed if filters is None else B.subscribed(landed, filters)
    return (B.rejects(subscribed).writeStream.format("parquet")
            .option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def first_messages(landed: DataFrame, horizon: str | None = None) -> DataFrame:
    """A stream's messages without those landed before under the same sequence number.

    Without a ``horizon`` every number is remembered. With one, such as ``"1 hour"``, numbers
    are forgotten when arrival times have moved on by so much, which bounds the state; messages
    that are landed later than that are then dropped.
    """
    if horizon is None:
        return landed.dropDuplicates(["landing_seq"])
    return landed.withWatermark("arrived_at", horizon).dropDuplicatesWithinWatermark(["landing_seq"])


def start_once(landed: DataFrame, filters: list[str] | None, path: str, checkpoint: str,
               horizon: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Forward or quarantine each landed message once, to folders ``records`` and ``quarantine`` in ``path``.

    Messages outside the subscription or above the third level are left out before their
    numbers are remembered. A batch that is repeated after a stop replaces what it wrote before.
    """
    wanted = B.depth_guard(landed if filters is None else B.subscribed(landed, filters))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # the state store is read once for both outputs
        try:
            (B.bridge_records(batch, None).write.mode("overwrite").partitionBy("kafka_topic")
             .parquet(os.path.join(path, "records", f"batch_id={batch_id}")))
            B.rejects(batch).write.mode("overwrite").parquet(os.path.join(path, "quarantine", f"batch_id={batch_id}"))
        finally:
            batch.unpersist()

    return start_callback(first_messages(wanted, horizon), write, checkpoint, trigger=trigger or {"availableNow": True})


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """What :func:`start_once` has forwarded: ``landing_seq, kafka_topic, key, value``."""
    return (spark.read.schema("landing_seq BIGINT, key STRING, value STRING, kafka_topic STRING")
            .parquet(os.path.join(path, "records")).select("landing_seq", "kafka_topic", "key", "value"))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """What :func:`start_once` has set aside: ``landing_seq, topic, payload, reason``."""
    return (spark.read.schema("landing_seq BIGINT, topic STRING, payload BINARY, reason STRING")
            .parquet(os.path.join(path, "quarantine")).select("landing_seq", "topic", "payload", "reason"))
