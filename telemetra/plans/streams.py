"""Streaming jobs run over a table read as a stream.

Each job starts a real Structured Streaming query over the table's files, lets
it process everything available, and returns what its sink holds (or, for the
console, a per-batch summary). Checkpoints and outputs go under the session's
shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import bridge as B
from telemetra.operators.offsets import latest_commits
from telemetra.operators.telemetry import typed_telemetry
from telemetra.operators.windows import TUMBLING_SIZE
from telemetra.plans.bridge import DEFAULT_LIST_ID
from telemetra.session import new_work_dir
from telemetra.sinks.console import start_callback, start_console
from telemetra.sources.files import read_parquet, read_table, table_path
from telemetra.sources.landed import stream_landed
from telemetra.sources.schemas import LANDED_SCHEMA
from telemetra.streaming import bridge as SB
from telemetra.streaming import idle as IDL
from telemetra.streaming import offsets as OF
from telemetra.streaming import rollups as SR
from telemetra.streaming import state as ST
from telemetra.streaming.sources import table_stream

log = logging.getLogger(__name__)


def _progress(spark: SparkSession, query) -> DataFrame:
    rows = [(int(p["batchId"]), int(p["numInputRows"]),
             sum(int(op.get("numRowsDroppedByWatermark", 0) or 0) for op in (p.get("stateOperators") or [])))
            for p in query.recentProgress]
    return spark.createDataFrame(rows, "batch_id BIGINT, input_rows BIGINT, dropped_by_watermark BIGINT")


def console_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print the watermarked 5-second rollup per batch; return the per-batch summary."""
    rollup = SR.event_time_rollup(table_stream(spark, tables_dir, "broker_records"))
    query = start_console(rollup, new_work_dir(spark, "console_ckpt"), trigger={"availableNow": True})
    query.awaitTermination()
    return _progress(spark, query)


def _batch_writer(path: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed batch idempotent.
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))
    return write_batch


def callback_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand each batch of 5-second rollups to a writer callback; return what it wrote."""
    out = new_work_dir(spark, "callback_out")
    rollup = SR.event_time_rollup(table_stream(spark, tables_dir, "broker_records"))
    query = start_callback(rollup, _batch_writer(out), new_work_dir(spark, "callback_ckpt"),
                           trigger={"availableNow": True})
    query.awaitTermination()
    return spark.read.parquet(out)


def device_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's latest reading, kept in a state table that every batch of a stream updates."""
    table = new_work_dir(spark, "device_state")
    latest = ST.latest_reading_updates(table_stream(spark, tables_dir, "broker_records"))
    query = start_callback(latest, ST.upsert_into_folder(spark, table, ["topic"]), new_work_dir(spark, "device_state_ckpt"),
                           output_mode="update", trigger={"availableNow": True})
    query.awaitTermination()
    return ST.read_state(spark, table)


def bridge_stream_resume(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST_ID) -> DataFrame:
    """The bridge as a stream over the landing files as they arrive, stopped while it reads the second one.

    Each restart goes on from the checkpoint. Returns what was forwarded; messages that are no JSON objects
    lie in the quarantine folder beside it, and the log says how many there are.
    """
    filters = B.load_filter_lists(read_table(spark, tables_dir, "sub_lists"), [list_id]).get(list_id, [])
    folder = new_work_dir(spark, "bridge_resume")
    landing, output, checkpoint = (os.path.join(folder, name) for name in ("landing", "output", "checkpoint"))

    def arrive(name: str) -> None:
        read_parquet(spark, table_path(tables_dir, name), LANDED_SCHEMA).write.mode("append").parquet(landing)

    def start(trigger: dict):
        return SB.start_once(stream_landed(spark, landing), filters, output, checkpoint, trigger=trigger)

    arrive("mqtt_messages")
    query = start({"processingTime": "0 seconds"})
    query.processAllAvailable()
    arrive("landing_file_2")
    query.stop()
    start({"availableNow": True}).awaitTermination()
    arrive("landing_file_3")
    start({"availableNow": True}).awaitTermination()
    log.info("messages in quarantine: %d", SB.read_quarantine(spark, output).count())
    return SB.read_records(spark, output)


def group_offset_commit(spark: SparkSession, tables_dir: str, group_id: str = "rollup-db") -> DataFrame:
    """What a consumer group reads from its latest commits on, and where its commits stand afterwards."""
    folder = new_work_dir(spark, "group_commits")
    commits, output = os.path.join(folder, "commits"), os.path.join(folder, "output")
    read_table(spark, tables_dir, "group_offsets").write.parquet(os.path.join(commits, "earlier"))
    records, work = read_table(spark, tables_dir, "broker_records"), os.path.join(folder, "job")
    OF.start_group(table_stream(spark, tables_dir, "broker_records"), records, commits, group_id, work,
                   _batch_writer(output)).awaitTermination()
    starts = OF.start_positions(spark, os.path.join(work, "start"), records, commits, group_id)
    written = (spark.read.schema(records.schema).parquet(output).groupBy(F.col("topic").alias("kafka_topic"), "partition")
               .agg(F.count("*").alias("records")))
    committed = latest_commits(OF.read_commits(spark, commits), group_id).drop("group_id")
    return (starts.join(written, OF.PARTITION, "left").join(committed, OF.PARTITION)
            .select(*OF.PARTITION, "start_offset", F.coalesce("records", F.lit(0)).alias("records"), "committed_offset"))


def session_rollup_stream(spark: SparkSession, tables_dir: str, delay: str = SR.DEFAULT_DELAY) -> DataFrame:
    """Per-device bursts from a stream; the last ones close when the end of the input is announced.

    The log says how many rows came too late.
    """
    folder = new_work_dir(spark, "session_stream")
    output, checkpoint, ends = (os.path.join(folder, name) for name in ("output", "checkpoint", "ends"))
    bursts = SR.session_rollup_stream(table_stream(spark, tables_dir, "broker_records"), delay,
                                      ends=SR.end_stream(spark, ends))
    late = SR.LateRows()
    spark.streams.addListener(late)
    try:
        SR.write_parquet(bursts, output, checkpoint).awaitTermination()
        SR.announce_end(read_table(spark, tables_dir, "broker_records"), ends, delay)
        query = SR.write_parquet(bursts, output, checkpoint)
        query.awaitTermination()
        log.info("rows that came too late: %d", late.total(query))
    finally:
        spark.streams.removeListener(late)
    return spark.read.schema(bursts.schema).parquet(output)


def processing_time_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed telemetry stamped with the time it is processed."""
    typed = typed_telemetry(read_table(spark, tables_dir, "broker_records"))
    return SR.with_processing_time(typed, "processed_at")


def processing_time_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5-second rollup windowed on the time at which each record arrived; each window is emitted once."""
    folder = new_work_dir(spark, "arrival_stream")
    output, checkpoint, ends = (os.path.join(folder, name) for name in ("output", "checkpoint", "ends"))
    rollup = SR.arrival_time_rollup(table_stream(spark, tables_dir, "broker_records"), SR.end_stream(spark, ends))
    SR.write_parquet(rollup, output, checkpoint).awaitTermination()
    SR.announce_end(SR.timed_by_arrival(read_table(spark, tables_dir, "broker_records")), ends, SR.ARRIVAL_DELAY,
                    TUMBLING_SIZE)
    SR.write_parquet(rollup, output, checkpoint).awaitTermination()
    return spark.read.schema(rollup.schema).parquet(output)


def watermarked_tumbling_rollup(spark: SparkSession, tables_dir: str, delay: str = SR.DEFAULT_DELAY) -> DataFrame:
    """The rollup on record time with a watermark; windows are emitted once, late rows dropped.

    The number of dropped rows is logged; :func:`telemetra.streaming.rollups.dropped_rows`
    reads it from any running query.
    """
    out = new_work_dir(spark, "wm_out")
    rollup = SR.event_time_rollup(table_stream(spark, tables_dir, "broker_records"), delay=delay)
    query = SR.write_parquet(rollup, out, new_work_dir(spark, "wm_ckpt"))
    query.awaitTermination()
    log.info("rows dropped by the watermark: %d", SR.dropped_rows(query))
    return spark.read.schema(rollup.schema).parquet(out)


def idle_window_close(spark: SparkSession, tables_dir: str, idle_timeout_ms: int = 2_000) -> DataFrame:
    """Per-device windows, the last of each emitted once the device has been silent."""
    out = new_work_dir(spark, "idle_out")
    stream = IDL.idle_closing_rollup(table_stream(spark, tables_dir, "broker_records"),
                                     idle_timeout_ms=idle_timeout_ms)
    query = (stream.writeStream.format("parquet").outputMode("append").option("path", out)
             .option("checkpointLocation", new_work_dir(spark, "idle_ckpt"))
             .trigger(processingTime="1 second").start())
    try:
        _wait_until_drained(query, idle_timeout_ms)
    finally:
        query.stop()
    return spark.read.schema(IDL.CLOSED_SCHEMA).parquet(out)


def _wait_until_drained(query, idle_timeout_ms: int, limit_seconds: float = 3600.0) -> None:
    """Wait until all input is read and every device's open windows have been emitted.

    They are once a batch without input has run that began ``idle_timeout_ms`` after the last one with input.
    """
    start = lambda progress: dt.datetime.fromisoformat(progress["timestamp"])
    end, last_input = time.monotonic() + limit_seconds, None
    while time.monotonic() < end:
        time.sleep(max(idle_timeout_ms / 4000.0, 0.25))
        if query.exception() is not None:
            raise query.exception()
        history = query.recentProgress
        for progress in history:
            if int(progress["numInputRows"]) > 0:
                last_input = max(last_input or start(progress), start(progress))
        if not history or int(history[-1]["numInputRows"]) > 0 or query.status.get("isDataAvailable"):
            continue
        since = last_input or start(history[0])
        if start(history[-1]) - since > dt.timedelta(milliseconds=idle_timeout_ms):
            return
    raise TimeoutError(f"windows are still open after {limit_seconds} seconds")


def rollup_exactly_once_kafka(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish closed 5-second windows once per batch id, surviving a stop and restart.

    Each batch's windows are written under their batch id, replacing any earlier
    attempt of the same batch, and the checkpoint commits the batch afterwards;
    a restarted query resumes at the first uncommitted batch. The returned rows
    are what the sink holds after a run, a restart and a second run.
    """
    from telemetra.sinks.kafka import ROLLUP_KAFKA_SCHEMA, rollup_kafka_records

    out = new_work_dir(spark, "eo_out")
    ckpt = new_work_dir(spark, "eo_ckpt")

    def build():
        maxima = SR.event_time_rollup(table_stream(spark, tables_dir, "broker_records"),
                                      measures=None)
        conformed = maxima.select(*[F.col(f.name).cast(f.dataType) for f in ROLLUP_KAFKA_SCHEMA.fields])
        return rollup_kafka_records(conformed, "kafka_data")

    for _ in range(2):
        query = start_callback(build(), _batch_writer(out), ckpt, trigger={"availableNow": True})
        query.awaitTermination()
    return spark.read.parquet(out)
