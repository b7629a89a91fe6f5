"""Streaming jobs: stream equals batch, watermarks, restarts, idle closing, state upserts."""

from __future__ import annotations

import datetime as dt
import os
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from compare import rows_of

from telemetra.operators import windows
from telemetra.plans import bridge, rollups
from telemetra.sinks.console import start_callback
from telemetra.sources.schemas import KAFKA_RECORD_SCHEMA, LANDED_SCHEMA
from telemetra.streaming import bridge as SB
from telemetra.streaming import idle as IDL
from telemetra.streaming import rollups as SR
from telemetra.streaming import state as ST
from telemetra.streaming.sources import stream_parquet


def _split_into_files(src: str, folder: str, parts: int, sort_by: str) -> list[str]:
    """Write a table's rows, in ``sort_by`` order, as ``parts`` files with rising times."""
    table = pq.read_table(src).sort_by(sort_by)
    os.makedirs(folder, exist_ok=True)
    step = max(1, -(-table.num_rows // parts))
    paths = []
    for i in range(0, table.num_rows, step):
        p = os.path.join(folder, f"part-{i:08d}.parquet")
        pq.write_table(table.slice(i, step), p)
        t = time.time() - 1000 + len(paths)
        os.utime(p, (t, t))
        paths.append(p)
    return paths


def _closing_record(folder: str, name: str = "zz-close.parquet") -> None:
    """A made-up device record far in the future, so every real window closes."""
    row = {"key": [None], "value": [b'{"topic":"closing/record","data1":0}'], "topic": ["k_data_close"],
           "partition": [0], "offset": [0], "timestamp": [dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)],
           "timestampType": [0]}
    table = pa.table(row, schema=pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                                            ("partition", pa.int32()), ("offset", pa.int64()),
                                            ("timestamp", pa.timestamp("us", tz="UTC")),
                                            ("timestampType", pa.int32())]))
    path = os.path.join(folder, name)
    pq.write_table(table, path)


def _run_to_memory(df, name, ckpt, mode="append"):
    q = (df.writeStream.format("memory").queryName(name).outputMode(mode)
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    q.awaitTermination(600)
    return q


def test_stream_equals_batch_for_tumbling_rollup(spark, odd, tmp_path):
    folder = str(tmp_path / "records")
    _split_into_files(f"{odd}/broker_records.parquet", folder, 6, "timestamp")
    _closing_record(folder)
    stream = stream_parquet(spark, folder, KAFKA_RECORD_SCHEMA, max_files_per_trigger=1)
    q = _run_to_memory(SR.event_time_rollup(stream, delay="5 minutes"), "tumble_out", str(tmp_path / "ck"))
    assert SR.dropped_rows(q) == 0
    got = rows_of(spark.table("tumble_out").where("topic <> 'closing/record'"))
    assert got == rows_of(rollups.tumbling_rollup(spark, odd))


def test_restart_resumes_from_checkpoint(spark, odd, tmp_path):
    folder = str(tmp_path / "records")
    files = _split_into_files(f"{odd}/broker_records.parquet", str(tmp_path / "all"), 4, "timestamp")
    os.makedirs(folder)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = stream_parquet(spark, folder, KAFKA_RECORD_SCHEMA)
        q = SR.write_parquet(SR.event_time_rollup(stream, delay="5 minutes"), out, ckpt)
        q.awaitTermination(600)

    for f in files[:2]:
        os.link(f, os.path.join(folder, os.path.basename(f)))
    run()
    for f in files[2:]:
        os.link(f, os.path.join(folder, os.path.basename(f)))
    _closing_record(folder)
    run()
    got = rows_of(spark.read.parquet(out).where("topic <> 'closing/record'"))
    assert got == rows_of(rollups.tumbling_rollup(spark, odd))


def test_watermark_drops_and_counts_late_rows(spark, tmp_path):
    folder = str(tmp_path / "late")
    os.makedirs(folder)
    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    # Seconds of made-up rows per file; the row at 3 s arrives once the watermark of
    # the previous batch (the one Spark drops late rows by) is past its window.
    batches = [[0, 1, 2], [60], [100], [3], [200]]
    for i, secs in enumerate(batches):
        vals = [f'{{"topic":"d","data1":{s},"data2":1}}'.encode() for s in secs]
        table = pa.table({"key": [None] * len(secs), "value": vals, "topic": ["k_data"] * len(secs),
                          "partition": [0] * len(secs), "offset": list(range(len(secs))),
                          "timestamp": [base + dt.timedelta(seconds=s) for s in secs],
                          "timestampType": [0] * len(secs)},
                         schema=pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                                           ("partition", pa.int32()), ("offset", pa.int64()),
                                           ("timestamp", pa.timestamp("us", tz="UTC")),
                                           ("timestampType", pa.int32())]))
        p = os.path.join(folder, f"b{i}.parquet")
        pq.write_table(table, p)
        os.utime(p, (1000 + i, 1000 + i))
    stream = stream_parquet(spark, folder, KAFKA_RECORD_SCHEMA, max_files_per_trigger=1)
    q = _run_to_memory(SR.event_time_rollup(stream, delay="10 seconds"), "late_out", str(tmp_path / "ck"))
    assert SR.dropped_rows(q) == 1
    first = spark.table("late_out").where("window_start = '2025-01-01 00:00:00'").collect()
    assert [(r["g_data1"], r["acc_data1"]) for r in first] == [(2, 3)]


def test_idle_closing_emits_every_window_once(spark, small, tmp_path):
    folder = str(tmp_path / "records")
    _split_into_files(f"{small}/broker_records.parquet", folder, 3, "timestamp")
    stream = IDL.idle_closing_rollup(stream_parquet(spark, folder, KAFKA_RECORD_SCHEMA), idle_timeout_ms=1000)
    q = (stream.writeStream.format("memory").queryName("idle_out").outputMode("append")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(processingTime="500 milliseconds").start())
    try:
        from telemetra.plans.streams import _wait_until_drained
        _wait_until_drained(q, 1000)
    finally:
        q.stop()
    assert rows_of(spark.table("idle_out").drop("late_rows")) == rows_of(rollups.tumbling_rollup(spark, small))


def test_running_count_and_bridge_stream(spark, odd, tmp_path):
    folder = str(tmp_path / "landed")
    _split_into_files(f"{odd}/mqtt_messages.parquet", folder, 3, "arrived_at")
    landed = stream_parquet(spark, folder, LANDED_SCHEMA)
    q = ST.start_running_count(landed, "count_out", str(tmp_path / "ck1"))
    q.awaitTermination(600)
    assert spark.table("count_out").collect()[0]["messages"] == spark.read.parquet(folder).count()
    out = str(tmp_path / "routes")
    q = SB.start_to_folders(stream_parquet(spark, folder, LANDED_SCHEMA), None, out, str(tmp_path / "ck2"))
    q.awaitTermination(600)
    from telemetra.sinks.files import read_routed
    want = rows_of(bridge.kafka_routed_sink(spark, odd))
    assert rows_of(read_routed(spark, out)) == want


def test_device_state_upserts_match_batch(spark, odd, tmp_path):
    folder = str(tmp_path / "records")
    _split_into_files(f"{odd}/broker_records.parquet", folder, 4, "offset")
    stream = stream_parquet(spark, folder, KAFKA_RECORD_SCHEMA, max_files_per_trigger=1)
    state_path = str(tmp_path / "state")
    q = start_callback(ST.latest_reading_updates(stream), ST.upsert_into_folder(spark, state_path, ["topic"]),
                       str(tmp_path / "ck"), output_mode="update", trigger={"availableNow": True})
    q.awaitTermination(600)
    from telemetra.plans import devices
    assert rows_of(ST.read_state(spark, state_path)) == rows_of(devices.device_last_reading(spark, odd))


def test_native_session_stream_matches_batch(spark, odd, tmp_path):
    folder = str(tmp_path / "records")
    _split_into_files(f"{odd}/broker_records.parquet", folder, 3, "timestamp")
    _closing_record(folder)
    stream = stream_parquet(spark, folder, KAFKA_RECORD_SCHEMA, max_files_per_trigger=1)
    _run_to_memory(SR.session_rollup_stream(stream, delay="5 minutes"), "sess_out", str(tmp_path / "ck"))
    got = rows_of(spark.table("sess_out").where("topic <> 'closing/record'"))
    assert got == rows_of(windows.session_rollup(rollups.telemetry(spark, odd)))


def test_console_jobs_run(spark, small, tmp_path):
    from telemetra.streaming import jobs

    folder = str(tmp_path / "records")
    _split_into_files(f"{small}/broker_records.parquet", folder, 2, "timestamp")
    for i, start in enumerate([
        lambda ck: jobs.start_inspection(stream_parquet(spark, folder, KAFKA_RECORD_SCHEMA), ck,
                                         trigger={"availableNow": True}),
        lambda ck: jobs.start_rollup_console(stream_parquet(spark, folder, KAFKA_RECORD_SCHEMA), ck,
                                             sessions=True, trigger={"availableNow": True}),
    ]):
        q = start(str(tmp_path / f"ck{i}"))
        q.awaitTermination(600)
        assert q.exception() is None
        assert sum(p["numInputRows"] for p in q.recentProgress) == spark.read.parquet(folder).count()


def test_telemetry_table_stream_matches_batch(spark, odd, tmp_path):
    from telemetra.plans import records
    from telemetra.streaming import jobs

    folder = str(tmp_path / "records")
    _split_into_files(f"{odd}/broker_records.parquet", folder, 3, "offset")
    stream = stream_parquet(spark, folder, KAFKA_RECORD_SCHEMA, max_files_per_trigger=1)
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    for q in jobs.start_telemetry_table(stream, table, quarantine, str(tmp_path / "ck")):
        q.awaitTermination(600)
    batch = records.telemetry_table_write(spark, odd)
    got = spark.read.schema(batch.schema).parquet(table).select(*batch.columns)
    assert rows_of(got) == rows_of(batch)
    assert rows_of(spark.read.parquet(quarantine)) == rows_of(records.bad_record_quarantine(spark, odd))


def test_processing_time_rollup_keeps_every_reading(spark, small):
    from pyspark.sql import functions as F

    from telemetra.plans import streams

    got = streams.processing_time_rollup(spark, small)
    typed = rollups.telemetry(spark, small)
    # Wall-clock windows have no fixed bounds; the sums per device must still add up.
    per_device = got.groupBy("topic").agg(F.sum("acc_data1").alias("s1"), F.sum("acc_data2").alias("s2"))
    want = typed.groupBy("topic").agg(F.sum(F.col("data1").cast("long")).alias("s1"),
                                      F.sum(F.col("data2").cast("long")).alias("s2"))
    assert rows_of(per_device) == rows_of(want)
    assert got.where("window_end <= window_start").count() == 0


def test_watermarked_job_emits_only_closed_windows_exactly(spark, small):
    from telemetra.plans import streams

    emitted = rows_of(streams.watermarked_tumbling_rollup(spark, small, delay="10 seconds"))
    batch = rows_of(rollups.tumbling_rollup(spark, small))
    # Every window the stream emitted is the batch result for it; windows still
    # open when the input ended are the only ones missing.
    assert emitted and not (emitted - batch)
    last = max(r[2] for r in batch)
    missing = batch - emitted
    assert all(r[2] > last - dt.timedelta(seconds=15) for r in missing)


def test_restarted_publisher_writes_each_window_once(spark, small):
    import json
    from collections import Counter as C

    from telemetra.plans import streams

    written = streams.rollup_exactly_once_kafka(spark, small).collect()
    keys = C((json.loads(r["value"])["topic"], json.loads(r["value"])["window_start"]) for r in written)
    assert keys and max(keys.values()) == 1
    assert {r["kafka_topic"] for r in written} == {"kafka_data"}
    closed = streams.watermarked_tumbling_rollup(spark, small)
    assert len(keys) == closed.count()
