"""Per-device window rollups: five measures per device and window.

``g_data1``/``g_data2`` are the largest readings (not the last), ``acc_data1``/
``acc_data2`` the sums inside one window as BIGINT, ``data1xdata2`` the largest
per-row product computed in 64 bits (never wrapped). NULL readings are skipped;
an all-NULL group gives NULL; a NULL device is its own group.

Tumbling windows use Spark's ``window``: epoch-aligned, half-open, and planned
as a partial aggregate before the shuffle, so a hot device costs one row per map
task and window rather than one row per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.operators.sequences import TEN_MINUTES_MICROS, session_aggregates

ROLLUP_COLUMNS = ["topic", "window_start", "window_end", "g_data1", "g_data2",
                  "acc_data1", "acc_data2", "data1xdata2"]
TUMBLING_SIZE = "5 seconds"  # window size of the rollup jobs


def rollup_measures(a: str = "data1", b: str = "data2") -> list[Column]:
    """The five rollup measures over readings ``a`` and ``b``."""
    return [
        F.max(a).alias("g_data1"),
        F.max(b).alias("g_data2"),
        F.sum(F.col(a).cast("long")).alias("acc_data1"),
        F.sum(F.col(b).cast("long")).alias("acc_data2"),
        F.max(F.col(a).cast("long") * F.col(b).cast("long")).alias("data1xdata2"),
    ]


def maxima_measures(a: str = "data1", b: str = "data2") -> list[Column]:
    """Only the two maxima, as published to Kafka."""
    return [F.max(a).alias("g_data1"), F.max(b).alias("g_data2")]


def tumbling_rollup(telemetry: DataFrame, size: str = TUMBLING_SIZE, time_col: str = "ts",
                    key: str = "topic", measures: list[Column] | None = None) -> DataFrame:
    """One row per device and fixed window holding at least one row.

    Works on batch and streaming input; on a stream, add a watermark first
    (see :mod:`telemetra.streaming.rollups`) so each window is emitted once.
    """
    measures = measures if measures is not None else rollup_measures()
    grouped = telemetry.groupBy(F.col(key), F.window(time_col, size).alias("_w")).agg(*measures)
    names = [c for c in grouped.columns if c not in (key, "_w")]
    return grouped.select(F.col(key).alias("topic"),
                          F.col("_w.start").alias("window_start"),
                          F.col("_w.end").alias("window_end"), *names)


def session_rollup_native(telemetry: DataFrame, gap: str = "1 second", time_col: str = "ts",
                          key: str = "topic") -> DataFrame:
    """Per-device sessions with Spark's ``session_window`` (streaming form).

    A stream keeps each open session in the state store; rows exactly one gap
    apart stay in one session.
    """
    grouped = telemetry.groupBy(F.col(key), F.session_window(time_col, gap).alias("_w")).agg(
        *rollup_measures())
    return grouped.select("topic", F.col("_w.start").alias("window_start"),
                          F.col("_w.end").alias("window_end"),
                          "g_data1", "g_data2", "acc_data1", "acc_data2", "data1xdata2")


def session_rollup(telemetry: DataFrame, gap_seconds: float = 1.0, time_col: str = "ts",
                   key: str = "topic", chunk_micros: int = TEN_MINUTES_MICROS) -> DataFrame:
    """Per-device bursts ended by more than ``gap_seconds`` of silence (batch form).

    ``window_start`` is the first row's time, ``window_end`` the last row's plus
    the gap. Rows are aggregated before they are shuffled, see
    :func:`telemetra.operators.sequences.session_aggregates`.
    """
    gap_us = int(round(gap_seconds * 1_000_000))
    merged = [F.max("g_data1").alias("g_data1"), F.max("g_data2").alias("g_data2"),
              F.sum("acc_data1").alias("acc_data1"), F.sum("acc_data2").alias("acc_data2"),
              F.max("data1xdata2").alias("data1xdata2")]
    sessions = session_aggregates(telemetry, key, time_col, gap_us, rollup_measures(), merged, chunk_micros)
    return sessions.select(
        F.col(key).alias("topic"), F.col("session_start").alias("window_start"),
        F.timestamp_micros(F.unix_micros("session_last") + F.lit(gap_us)).alias("window_end"),
        "g_data1", "g_data2", "acc_data1", "acc_data2", "data1xdata2")
