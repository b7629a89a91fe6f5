"""Per-device state and behaviour: latest values, changes, gaps, bursts, summaries.

Latest-value tables are ``max(struct(order..., values...))`` aggregates, which
Spark pre-aggregates per map task. Sequence questions (previous row, bursts)
use the chunked operators of :mod:`telemetra.operators.sequences`, so a device
sending a third of all messages is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions import payloads as P
from telemetra.functions import topics as TP
from telemetra.functions.timefmt import utc_hour
from telemetra.operators.rows import select_where
from telemetra.operators.sequences import (TEN_MINUTES_MICROS, session_aggregates, with_previous,
                                           with_running_max_before)

DEVICE_KINDS = ["data", "status", "alarm"]  # first levels that belong to a device


def status_text(payload) -> F.Column:
    """A status payload as text trimmed of surrounding white space; NULL if not UTF-8."""
    return F.regexp_replace(P.utf8_text(payload), r"(?U)^\s+|\s+$", "")


def last_reading(telemetry_with_ids: DataFrame) -> DataFrame:
    """Latest typed reading per device (ties: greater Kafka topic, partition, offset)."""
    latest = (telemetry_with_ids.where(F.col("topic").isNotNull())
              .groupBy("topic")
              .agg(F.max(F.struct("ts", "kafka_topic", "partition", "offset", "data1", "data2"))
                   .alias("_r")))
    return latest.select("topic", F.col("_r.ts").alias("last_ts"),
                         F.col("_r.data1").alias("data1"), F.col("_r.data2").alias("data2"))


def status_rows(landed: DataFrame) -> DataFrame:
    """Landed ``status/...`` rows as ``device, arrived_at, landing_seq, status``."""
    return (landed.where(TP.first_level("topic") == "status")
            .select(TP.device_of("topic").alias("device"), "arrived_at", "landing_seq",
                    status_text("payload").alias("status")))


def latest_status(landed: DataFrame) -> DataFrame:
    """Current status text of every device (latest arrival, ties to larger sequence)."""
    latest = status_rows(landed).groupBy("device").agg(
        F.max(F.struct("arrived_at", "landing_seq", "status")).alias("_s"))
    return latest.select("device", F.col("_s.arrived_at").alias("arrived_at"),
                         F.col("_s.status").alias("status"))


def status_transitions(landed: DataFrame, chunk_micros: int = TEN_MINUTES_MICROS) -> DataFrame:
    """Each device's status changes in arrival order; the first message counts."""
    rows = status_rows(landed).dropDuplicates(["landing_seq"])  # only status rows are shuffled
    rows = rows.select("*", F.unix_micros("arrived_at").alias("_us"))
    linked = with_previous(rows, ["device"], ["_us", "landing_seq"], ["status"], chunk_micros)
    changed = F.col("prev").isNull() | ~F.col("status").eqNullSafe(F.col("prev.status"))
    return linked.where(changed).select("device", "arrived_at", "landing_seq",
                                        F.col("prev.status").alias("prev_status"), "status")


def alarm_context(landed: DataFrame, chunk_micros: int = TEN_MINUTES_MICROS) -> DataFrame:
    """Every alarm message with its device's last reading at or before it.

    Readings are ``data`` messages whose ``data1`` and ``data2`` convert to INT. The last
    one is a running maximum over the device's readings by time, so no join is needed.
    """
    kind = TP.first_level("topic")
    messages = (landed.where(F.col("topic").contains("/") & kind.isin("alarm", "data"))
                .select("landing_seq", "topic", "payload", "arrived_at", (kind == "alarm").alias("_alarm")))
    parsed = P.with_envelope(messages, "payload", "topic", "_object").withColumn(
        "_members", F.from_json("_object", "data1 variant, data2 variant"))
    values = parsed.withColumns({c: P.coerce_int(F.col(f"_members.{c}")) for c in ("data1", "data2")})
    usable = F.col("_object").isNotNull()
    for c in ("data1", "data2"):
        usable = usable & P.int_member_ok(F.col(f"_members.{c}"), F.col(c))
    rows = select_where(values, F.col("_alarm") | usable, [
        "landing_seq", F.expr("substring(topic, instr(topic, '/') + 1)").alias("device"), "arrived_at", "_alarm",
        F.when(F.col("_alarm"), P.utf8_text("payload")).alias("alarm"),
        F.when(~F.col("_alarm"), F.struct("arrived_at", "landing_seq", "data1", "data2")).alias("_reading"),
        # an alarm comes after the readings of its own instant
        (2 * F.unix_micros("arrived_at") + F.col("_alarm").cast("long")).alias("_order")])
    linked = with_running_max_before(rows.dropDuplicates(["landing_seq"]), ["device"], "_order", "_reading",
                                     2 * chunk_micros, "_last")
    return linked.where("_alarm").select(
        "landing_seq", "device", F.col("arrived_at").alias("alarm_at"), "alarm",
        F.col("_last.arrived_at").alias("reading_at"), F.col("_last.data1").alias("data1"),
        F.col("_last.data2").alias("data2"))


def silence_gaps(landed: DataFrame, min_gap_seconds: int = 60,
                 chunk_micros: int = TEN_MINUTES_MICROS) -> DataFrame:
    """Periods longer than ``min_gap_seconds`` in which a device sent nothing.

    No such period lies within a stretch of that length in which messages arrived, so
    only each stretch's first and last arrival are put in order.
    """
    least = min_gap_seconds * 1_000_000
    us = F.unix_micros("arrived_at")
    rows = (landed.where(TP.first_level("topic").isin(DEVICE_KINDS) & F.col("arrived_at").isNotNull())
            .groupBy(TP.device_of("topic").alias("device"), F.floor(us / max(least, 1)).alias("_stretch"))
            .agg(F.min(us).alias("_first"), F.max(us).alias("_last")).drop("_stretch"))
    linked = with_previous(rows, ["device"], ["_first"], ["_last"], chunk_micros)
    gap_us = F.col("_first") - F.col("prev._last")
    return (linked.where(gap_us > least)
            .select("device", F.timestamp_micros("prev._last").alias("gap_start"),
                    F.timestamp_micros("_first").alias("gap_end"),
                    F.floor(gap_us / 1000).cast("long").alias("gap_ms")))


def counter_resets(telemetry_with_ids: DataFrame, chunk_micros: int = TEN_MINUTES_MICROS) -> DataFrame:
    """Rows whose counter ``data2`` is below the device's previous reading."""
    rows = (telemetry_with_ids.where(F.col("topic").isNotNull() & F.col("data2").isNotNull())
            .select("topic", "ts", "kafka_topic", "partition", "offset", "data2",
                    F.unix_micros("ts").alias("_us")))
    linked = with_previous(rows, ["topic"], ["_us", "kafka_topic", "partition", "offset"], ["data2"],
                           chunk_micros)
    return (linked.where(F.col("data2") < F.col("prev.data2"))
            .select("topic", "ts", F.col("prev.data2").alias("prev_data2"), "data2"))


def session_stats(telemetry: DataFrame, gap_seconds: float = 1.0,
                  chunk_micros: int = TEN_MINUTES_MICROS) -> DataFrame:
    """Per device: number of bursts, rows, largest burst and longest burst span."""
    gap_us = int(round(gap_seconds * 1_000_000))
    per_session = session_aggregates(telemetry, "topic", "ts", gap_us, [F.count(F.lit(1)).alias("_rows")],
                                     [F.sum("_rows").alias("_rows")], chunk_micros)
    span_ms = F.floor((F.unix_micros("session_last") - F.unix_micros("session_start")) / 1000)
    return per_session.groupBy("topic").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("_rows").alias("rows"),
        F.max("_rows").alias("max_rows"), F.max(span_ms).cast("long").alias("max_span_ms"))


def hourly_summary(telemetry: DataFrame) -> DataFrame:
    """Per device and UTC hour: good rows, NULL ``data1`` rows and ``data1`` statistics."""
    return (telemetry.groupBy("topic", utc_hour("ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("data1").isNull(), 1)).alias("nulls_data1"),
                 F.min("data1").alias("min_data1"), F.max("data1").alias("max_data1"),
                 F.avg("data1").alias("mean_data1")))


def window_coverage(telemetry: DataFrame, window_seconds: int = 5) -> DataFrame:
    """Per device and UTC hour: 5-second windows holding a reading, and their share."""
    width = window_seconds * 1_000_000
    windows = (telemetry.where(F.col("topic").isNotNull())
               .select("topic", utc_hour("ts").alias("hour_start"),
                       F.floor(F.unix_micros("ts") / width).alias("_w"))
               .distinct())
    per_hour = 3600 // window_seconds
    return (windows.groupBy("topic", "hour_start").agg(F.count(F.lit(1)).alias("windows"))
            .select("topic", "hour_start", "windows", (F.col("windows") / per_hour).alias("coverage")))


def approx_distinct_devices(telemetry_with_ids: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per Kafka topic and UTC hour (HyperLogLog++)."""
    return (telemetry_with_ids.groupBy("kafka_topic", utc_hour("ts").alias("hour_start"))
            .agg(F.approx_count_distinct("topic", rsd).alias("devices")))


def approx_quantiles(telemetry: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimated median and 99th percentile of ``data1`` per device.

    ``percentile_approx`` keeps a bounded sketch per device and merges partial
    sketches across tasks; rank error is at most ``1/accuracy`` of the count
    (0.1% by default, well inside the 1% a report needs), and sketch memory
    grows with ``accuracy``, not with the device's row count.
    """
    q = F.percentile_approx("data1", [0.5, 0.99], accuracy)
    grouped = (telemetry.where(F.col("topic").isNotNull() & F.col("data1").isNotNull())
               .groupBy("topic").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return grouped.select("topic", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))
