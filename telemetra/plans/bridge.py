"""Jobs over landed device messages: scanning, routing and the bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import bridge as B
from telemetra.operators.dedup import landed_dedup as _landed_dedup
from telemetra.operators.traffic import routed_counts
from telemetra.session import new_work_dir
from telemetra.sinks.files import read_routed, write_routed
from telemetra.sources.files import read_table, spread
from telemetra.sources.landed import landed_message_scan as _scan

DEFAULT_LIST_ID = 101  # subscription list the bridge runs with by default


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mqtt_messages")


def _parsed_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows for jobs that parse every payload (spread over all cores)."""
    return spread(_landed(spark, tables_dir))


def _filters(spark: SparkSession, tables_dir: str, list_id: int) -> list[str]:
    lists = B.load_filter_lists(read_table(spark, tables_dir, "sub_lists"), [list_id])
    return lists.get(list_id, [])


def landed_message_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed messages as ``(topic, payload, ts)`` with the declared schema."""
    return _scan(spark, tables_dir)


def subscription_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every subscription list, the landed rows whose path matches one of its filters."""
    return B.tag_with_lists(_landed(spark, tables_dir), read_table(spark, tables_dir, "sub_lists"),
                            ["landing_seq", "topic"])


def topic_depth_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose path has at least three levels; payloads are not read."""
    return B.depth_guard(_landed(spark, tables_dir)).select("landing_seq", "topic")


def route_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct path and its Kafka route."""
    return B.route_map(_landed(spark, tables_dir))


def envelope_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with its envelope (NULL when the payload is not a JSON object)."""
    from telemetra.functions.payloads import with_envelope

    landed = _parsed_landed(spark, tables_dir).select("landing_seq", "topic", "payload")
    return with_envelope(landed, "payload", "topic", "envelope").select("landing_seq", "topic", "envelope")


def bridge_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routable landed rows whose payload is not a JSON object, with the reason."""
    return B.rejects(_parsed_landed(spark, tables_dir))


def route_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes shared by several distinct path prefixes."""
    return B.route_collisions(_landed(spark, tables_dir))


def ingest_bridge(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST_ID) -> DataFrame:
    """Bridge output for one subscription list: ``landing_seq, kafka_topic, key, value``.

    This is the record set the streaming bridge (``telemetra.streaming.bridge``)
    writes to Kafka or to route folders.
    """
    return B.bridge_records(_parsed_landed(spark, tables_dir), _filters(spark, tables_dir, list_id))


def kafka_routed_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every routable object payload to its route folder and read the sink back."""
    records = B.bridge_records(_parsed_landed(spark, tables_dir), None).drop("landing_seq")
    path = new_work_dir(spark, "kafka_routed_sink")
    write_routed(records, path)
    return read_routed(spark, path)


def routed_record_counts(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST_ID) -> DataFrame:
    """Bridge output per route and UTC hour: messages, distinct paths and bytes."""
    rows = B.forwarded(_parsed_landed(spark, tables_dir), _filters(spark, tables_dir, list_id))
    return routed_counts(rows)


def landed_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed messages without landing retries and broker redeliveries."""
    return _landed_dedup(_landed(spark, tables_dir))


def running_message_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed messages since the start (the batch form of the running count)."""
    return _landed(spark, tables_dir).agg(F.count(F.lit(1)).alias("messages"))


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what some of the jobs above return; the tests compare the jobs with it.

DEEP_PATHS_SQL = """
SELECT landing_seq, topic FROM mqtt_messages
WHERE len(string_split(topic, '/')) >= 3
"""

PATH_ROUTES_SQL = """
SELECT topic,
       CASE WHEN len(string_split(topic, '/')) >= 3
            THEN 'k_' || split_part(topic, '/', 1) || split_part(topic, '/', 2) || split_part(topic, '/', 3)
       END AS kafka_topic
FROM (SELECT DISTINCT topic FROM mqtt_messages)
"""

SHARED_ROUTES_SQL = """
WITH p AS (
  SELECT DISTINCT
         'k_' || split_part(topic, '/', 1) || split_part(topic, '/', 2) || split_part(topic, '/', 3) AS kafka_topic,
         split_part(topic, '/', 1) || '/' || split_part(topic, '/', 2) || '/' || split_part(topic, '/', 3) AS prefix
  FROM mqtt_messages WHERE len(string_split(topic, '/')) >= 3)
SELECT kafka_topic, count(*)::BIGINT AS n_prefixes, list_sort(list(prefix)) AS prefixes
FROM p GROUP BY kafka_topic HAVING count(*) > 1
"""

LANDED_ROWS_SQL = """
SELECT topic, payload, arrived_at AS ts FROM mqtt_messages
"""

MESSAGE_TOTAL_SQL = """
SELECT count(*) AS messages FROM mqtt_messages
"""

DEDUPLICATED_LANDING_SQL = """
WITH k AS (SELECT DISTINCT * FROM mqtt_messages)
SELECT landing_seq, topic, payload, qos, retained, dup, client_id, arrived_at FROM k d
WHERE NOT (d.dup AND EXISTS (
  SELECT 1 FROM k o
  WHERE NOT o.dup AND o.topic = d.topic AND o.payload = d.payload
    AND o.arrived_at <= d.arrived_at AND o.arrived_at >= d.arrived_at - INTERVAL 10 SECOND))
"""
