"""Streaming window rollups.

Event-time rollups use a watermark: a window is emitted once, in append mode,
when the watermark (largest record time seen minus the delay) passes its end;
rows older than the watermark are dropped and counted in the query progress
(``numRowsDroppedByWatermark``). Processing-time rollups window on the time each
micro-batch runs, as jobs that stamp rows with the wall clock do.
"""

from __future__ import annotations

import threading
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from telemetra.operators import windows
from telemetra.operators.telemetry import typed_telemetry

DEFAULT_DELAY = "5 minutes"  # how late a record may be and still count; landing takes up to this long

#: How far the arrivals that one batch reads may lie behind those of an earlier batch.
ARRIVAL_DELAY = "1 minute"


def event_time_rollup(records: DataFrame, delay: str = DEFAULT_DELAY,
                      size: str = windows.TUMBLING_SIZE, measures=None) -> DataFrame:
    """Typed telemetry rolled up per device and window, with a watermark on record time."""
    typed = typed_telemetry(records).withWatermark("ts", delay)
    return windows.tumbling_rollup(typed, size=size, measures=measures)


def session_rollup_stream(records: DataFrame, delay: str = DEFAULT_DELAY, gap: str = "1 second",
                          ends: DataFrame | None = None) -> DataFrame:
    """Per-device bursts, each emitted once after the watermark passes its end.

    A watermark follows the records, so the last bursts stay open while none arrive. ``ends``,
    a stream of times (``ts``) by which all input had arrived, moves it on: see :func:`announce_end`.
    """
    if ends is None:
        return windows.session_rollup_native(typed_telemetry(records).withWatermark("ts", delay), gap=gap)
    return _closing_rollup(records, ends, delay, F.session_window("ts", gap))


def _closing_rollup(records: DataFrame, ends: DataFrame, delay: str, window: Column) -> DataFrame:
    """Rollups over windows that also close once the end of the input is announced in ``ends``."""
    marks = ends.select("ts").withColumn("_end", F.lit(True))
    typed = typed_telemetry(records).withColumn("_end", F.lit(False))
    rows = typed.unionByName(marks, allowMissingColumns=True).withWatermark("ts", delay)
    # A filter on an aggregate stays above the watermark, which has to see the marks.
    grouped = rows.groupBy("topic", "_end", window.alias("_w")).agg(
        *windows.rollup_measures(), F.bool_or("_end").alias("_mark"))
    return grouped.where("not _mark").select(
        "topic", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        *windows.ROLLUP_COLUMNS[3:])


def end_stream(spark: SparkSession, path: str) -> DataFrame:
    """The stream of announced ends in the folder ``path``, which is made if it is new."""
    spark.createDataFrame([], "ts TIMESTAMP").write.mode("append").parquet(path)
    return spark.readStream.schema("ts TIMESTAMP").parquet(path)


def announce_end(records: DataFrame, path: str, delay: str = DEFAULT_DELAY, gap: str = "1 second") -> None:
    """Say that no records up to the latest of ``records`` are missing, so that all open windows close.

    Adds one time to the folder ``path``; the streams of records stay as they are. Records that still
    arrive for closed windows count as late.
    """
    after = F.max("timestamp") + F.expr(f"interval {delay}") + 2 * F.expr(f"interval {gap}")
    records.agg(after.alias("ts")).where("ts is not null").write.mode("append").parquet(path)


class LateRows(StreamingQueryListener):
    """Counts the rows that queries drop for being older than the watermark, over whole runs.

    A query keeps its id when it is started again from its checkpoint, and its count here.
    """

    def __init__(self):
        self.dropped: Counter = Counter()
        self._ended: set[str] = set()
        self._change = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.dropped[str(event.progress.id)] += sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryTerminated(self, event) -> None:
        with self._change:
            self._ended.add(str(event.runId))
            self._change.notify_all()

    def total(self, query: StreamingQuery, timeout: float = 60.0) -> int:
        """Rows dropped by a query that has ended; waits until its last event has arrived."""
        with self._change:
            if not self._change.wait_for(lambda: str(query.runId) in self._ended, timeout):
                raise TimeoutError("the query has not ended")
        return self.dropped[str(query.id)]


def with_processing_time(typed: DataFrame, column: str = "processed_at") -> DataFrame:
    """Stamp rows with the wall-clock time of the micro-batch that processes them."""
    return typed.withColumn(column, F.current_timestamp())


def timed_by_arrival(records: DataFrame) -> DataFrame:
    """Records read from files, with the time at which their file arrived as their ``timestamp``.

    Each record keeps its arrival time however batches are cut or repeated, unlike the clock of the
    batch. Kafka does the same for topics with ``message.timestamp.type=LogAppendTime``.
    """
    return records.withColumn("timestamp", F.col("_metadata.file_modification_time"))


def arrival_time_rollup(records: DataFrame, ends: DataFrame, delay: str = ARRIVAL_DELAY,
                        size: str = windows.TUMBLING_SIZE) -> DataFrame:
    """The rollup on the arrival times of :func:`timed_by_arrival`; each window is emitted once.

    ``ends`` closes the last windows, see :func:`announce_end`.
    """
    return _closing_rollup(timed_by_arrival(records), ends, delay, F.window("ts", size))


def write_parquet(df: DataFrame, path: str, checkpoint: str, output_mode: str = "append",
                  trigger: dict | None = None, partition_by: list[str] | None = None) -> StreamingQuery:
    """Start a query appending to Parquet files; exactly-once through the checkpoint."""
    writer = (df.writeStream.format("parquet").outputMode(output_mode)
              .option("checkpointLocation", checkpoint).option("path", path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def dropped_rows(query: StreamingQuery) -> int:
    """Rows the query's watermark has dropped so far (summed over recent batches)."""
    total = 0
    for p in query.recentProgress:
        for op in p.get("stateOperators", []) or []:
            total += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return total
