"""Ready-to-start streaming jobs: inspection, rollups to the console, Kafka and a database.

Each function takes a streaming DataFrame of Kafka records (from
:func:`telemetra.sources.kafka.read_kafka` or a file stream) and a checkpoint
folder, and returns the started query. Event-time jobs emit each window once,
after the watermark passes it; the checkpoint holds source offsets and window
state, so a restarted job resumes without losing or repeating windows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetra.functions.encode import conform
from telemetra.operators import tables as TB
from telemetra.operators import windows
from telemetra.operators.rollup_table import to_database_rows
from telemetra.operators.telemetry import typed_telemetry
from telemetra.sinks import jdbc
from telemetra.sinks import kafka as K
from telemetra.sinks.console import start_callback, start_console
from telemetra.sources.kafka import kafka_reader_options, read_kafka
from telemetra.streaming import rollups as SR


def start_inspection(records: DataFrame, checkpoint: str, limit: int = 100,
                     trigger: dict | None = None) -> StreamingQuery:
    """Typed telemetry with ``data1`` below ``limit`` (shown as ``data_1``) on the console."""
    typed = typed_telemetry(records)
    typed.printSchema()
    shown = TB.rename_strict(TB.below(typed, "data1", limit), {"data1": "data_1"})
    return start_console(shown, checkpoint, trigger=trigger)


def start_merged_inspection(first: DataFrame, second: DataFrame, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Typed telemetry of two streams on one console.

    Each stream keeps its own position in the checkpoint, so after a stop both go on where they were.
    """
    typed = [typed_telemetry(records) for records in (first, second)]
    for rows in typed:
        rows.printSchema()
    return start_console(TB.union_all(*typed), checkpoint, trigger=trigger)


def start_rollup_console(records: DataFrame, checkpoint: str, sessions: bool = False,
                         delay: str = SR.DEFAULT_DELAY, trigger: dict | None = None) -> StreamingQuery:
    """The 5-second (or 1-second-gap session) rollup printed as windows close."""
    rollup = SR.session_rollup_stream(records, delay) if sessions else SR.event_time_rollup(records, delay)
    return start_console(rollup, checkpoint, trigger=trigger)


def unpublished_only(write: Callable[[DataFrame, int], None],
                     published: Callable[[dt.datetime], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A per-batch callback that writes windows, but none that a run before this one has already written.

    Only the first batch of a run can have been written before, in whole or in part: by a
    run that stopped before it noted the batch as done. Its windows are looked up in
    ``published(since)``, what was published from the earliest of these windows on.
    """
    first = True

    def publish(batch: DataFrame, batch_id: int) -> None:
        nonlocal first
        since = batch.agg(F.min("window_start")).first()[0] if first else None
        if since is not None:
            done = published(since).select(F.col("topic").alias("_topic"), F.col("window_start").alias("_start"))
            batch = batch.join(done, F.col("topic").eqNullSafe(F.col("_topic")) & (F.col("window_start") == F.col("_start")),
                               "left_anti")
        write(batch, batch_id)
        first = False

    return publish


def start_rollup_to_kafka(records: DataFrame, bootstrap_servers: str, checkpoint: str,
                          topic: str = "kafka_data", delay: str = SR.DEFAULT_DELAY,
                          trigger: dict | None = None) -> StreamingQuery:
    """Per-device 5-second maxima as unkeyed JSON records on ``topic``, each window once.

    After a restart the end of ``topic`` is read, see :func:`unpublished_only`. No window is
    published before it has begun, so the records since then hold all that matter.
    """
    maxima = conform(SR.event_time_rollup(records, delay, measures=windows.maxima_measures()), K.ROLLUP_KAFKA_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        K.write_batch(K.rollup_kafka_records(batch, topic).select("value"), K.producer_options(bootstrap_servers), topic)

    def published(since: dt.datetime) -> DataFrame:
        options = kafka_reader_options(bootstrap_servers, topics=[topic], starting_offsets="earliest") | {
            "startingTimestamp": str(int(since.timestamp() * 1000)), "startingOffsetsByTimestampStrategy": "latest"}
        return K.read_rollup_records(read_kafka(records.sparkSession, options, streaming=False))

    return start_callback(maxima, unpublished_only(write, published), checkpoint, trigger=trigger)


def start_rollup_to_database(records: DataFrame, url: str, table: str, properties: dict[str, str],
                             checkpoint: str, delay: str = SR.DEFAULT_DELAY, staging: str | None = None,
                             trigger: dict | None = None) -> StreamingQuery:
    """Per-device 5-second rollups with text bounds, written to a SQL table each batch.

    A failed write fails the batch, which is retried from the checkpoint: no row
    is lost. Plain appends may repeat a batch after such a retry; with
    ``staging`` each batch is merged on ``(topic, window_start, window_end)``
    instead, so replays leave one row per device window.
    """
    rollup = SR.event_time_rollup(records, delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = to_database_rows(batch)
        if staging is None:
            jdbc.append(rows, url, table, properties)
        else:
            jdbc.stage_and_merge(batch.sparkSession, rows, url, table, staging,
                                 ["topic", "window_start", "window_end"], properties)

    return start_callback(rollup, write, checkpoint, trigger=trigger)


def start_telemetry_table(records: DataFrame, table_path: str, quarantine_path: str,
                          checkpoint: str, trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Land typed telemetry partitioned by route and UTC hour, and quarantine bad records.

    Both outputs are Spark file sinks: each micro-batch is committed once in the
    sink's log, so a replayed batch is not written twice, and the checkpoints
    resume the source after a stop.
    """
    import os

    from telemetra.functions.timefmt import utc_hour
    from telemetra.operators.telemetry import split_good_bad

    good, bad = split_good_bad(records)
    table = good.select("*", utc_hour("ts").alias("hour_start"))
    trig = trigger or {"availableNow": True}
    q1 = (table.writeStream.format("parquet").partitionBy("kafka_topic", "hour_start")
          .option("path", table_path).option("checkpointLocation", os.path.join(checkpoint, "table"))
          .trigger(**trig).start())
    q2 = (bad.writeStream.format("parquet").option("path", quarantine_path)
          .option("checkpointLocation", os.path.join(checkpoint, "quarantine")).trigger(**trig).start())
    return q1, q2
