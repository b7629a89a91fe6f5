"""Per-device jobs: state tables, behaviour over time, summaries and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators import devices as D
from telemetra.operators import traffic as TR
from telemetra.plans.rollups import telemetry, telemetry_with_ids
from telemetra.sources.files import read_table, spread


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mqtt_messages")


def device_last_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest typed reading per device."""
    return D.last_reading(telemetry_with_ids(spark, tables_dir))


def alarm_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alarm message with the same device's last reading before it."""
    return D.alarm_context(spread(_landed(spark, tables_dir)))


def device_silence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods over 60 s in which a device sent nothing."""
    return D.silence_gaps(_landed(spark, tables_dir))


def counter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a device's counter ``data2`` drops."""
    return D.counter_resets(telemetry_with_ids(spark, tables_dir))


def approx_distinct_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct devices per Kafka topic and UTC hour."""
    return D.approx_distinct_devices(telemetry_with_ids(spark, tables_dir))


def approx_reading_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 99th percentile of ``data1`` per device."""
    return D.approx_quantiles(telemetry(spark, tables_dir))


def top_devices_by_messages(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The 20 paths with the most landed messages."""
    return TR.top_devices(_landed(spark, tables_dir), k)


def redelivery_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redeliveries and landing retries per gateway."""
    return TR.redelivery_rate(_landed(spark, tables_dir))


def payload_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload sizes per first path level."""
    return TR.payload_size_stats(_landed(spark, tables_dir))


def message_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed traffic by first path level and payload shape."""
    return TR.message_type_mix(spread(_landed(spark, tables_dir)))


def status_alarm_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and alarm messages per device and UTC hour."""
    return TR.status_alarm_counts(spread(_landed(spark, tables_dir)))


def envelope_topic_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads whose own topic member disagrees with their path."""
    return TR.envelope_topic_conflicts(spread(_landed(spark, tables_dir)))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's status changes in arrival order."""
    return D.status_transitions(_landed(spark, tables_dir))


def latest_status_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status text of every device."""
    return D.latest_status(_landed(spark, tables_dir))


def hourly_device_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and UTC hour: good readings and ``data1`` statistics."""
    return D.hourly_summary(telemetry(spark, tables_dir))


def device_session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: bursts, rows, largest burst, longest burst span."""
    return D.session_stats(telemetry(spark, tables_dir))


def device_window_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and UTC hour: share of 5-second windows with a reading."""
    return D.window_coverage(telemetry(spark, tables_dir))


def reading_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings far from their device's own median, in robust deviations."""
    from telemetra.operators.anomaly import flag_unusual

    typed = telemetry_with_ids(spark, tables_dir).select(
        "kafka_topic", "partition", "offset", "topic", "ts", "data1", "data2")
    return flag_unusual(typed, ["data1"])


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what some of the jobs above return; the tests compare the jobs with it.

_DEVICE = "CASE WHEN strpos(topic, '/') > 0 THEN substr(topic, strpos(topic, '/') + 1) ELSE '' END"
_STATUS = r"regexp_replace(try(decode(payload)), '^\s+|\s+$', '', 'g')"

BUSIEST_PATHS_SQL = """
WITH c AS (SELECT topic, count(*) AS messages FROM mqtt_messages GROUP BY topic)
SELECT (row_number() OVER (ORDER BY messages DESC, topic ASC))::INT AS rank, topic, messages,
       messages / (SELECT count(*) FROM mqtt_messages)::DOUBLE AS share
FROM c ORDER BY messages DESC, topic ASC LIMIT 20
"""

GATEWAY_REDELIVERIES_SQL = """
SELECT client_id, count(*) AS "rows", count(DISTINCT landing_seq) AS distinct_seq,
       count(*) FILTER (WHERE dup) AS dup_rows,
       count(*) FILTER (WHERE qos = 0) AS qos0, count(*) FILTER (WHERE qos = 1) AS qos1,
       count(*) FILTER (WHERE qos = 2) AS qos2
FROM mqtt_messages GROUP BY client_id
"""

PAYLOAD_SIZES_SQL = """
SELECT split_part(topic, '/', 1) AS first_level, count(*) AS messages,
       max(octet_length(payload))::BIGINT AS max_bytes, avg(octet_length(payload)) AS mean_bytes,
       count(*) FILTER (WHERE octet_length(payload) > 1024) AS over_1kb
FROM mqtt_messages GROUP BY 1
"""

SILENT_PERIODS_SQL = """
WITH d AS (
  SELECT DISTINCT """ + _DEVICE + """ AS device, arrived_at FROM mqtt_messages
  WHERE split_part(topic, '/', 1) IN ('data', 'status', 'alarm')),
g AS (SELECT device, lag(arrived_at) OVER (PARTITION BY device ORDER BY arrived_at) AS gap_start,
             arrived_at AS gap_end FROM d)
SELECT device, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000 AS gap_ms
FROM g WHERE epoch_us(gap_end) - epoch_us(gap_start) > 60000000
"""

CURRENT_STATUS_SQL = """
SELECT device, arrived_at, status FROM (
  SELECT """ + _DEVICE + """ AS device, arrived_at, """ + _STATUS + """ AS status,
         row_number() OVER (PARTITION BY """ + _DEVICE + """ ORDER BY arrived_at DESC, landing_seq DESC) AS rn
  FROM mqtt_messages WHERE split_part(topic, '/', 1) = 'status') WHERE rn = 1
"""

STATUS_CHANGES_SQL = """
WITH s AS (
  SELECT DISTINCT landing_seq, """ + _DEVICE + """ AS device, arrived_at, """ + _STATUS + """ AS status
  FROM mqtt_messages WHERE split_part(topic, '/', 1) = 'status'),
o AS (SELECT *, lag(status) OVER w AS prev_status, row_number() OVER w AS rn FROM s
      WINDOW w AS (PARTITION BY device ORDER BY arrived_at, landing_seq))
SELECT device, arrived_at, landing_seq, prev_status, status FROM o
WHERE rn = 1 OR status IS DISTINCT FROM prev_status
"""
