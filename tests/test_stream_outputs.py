"""What streams leave behind across batches, replays and restarts."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from collections import Counter

import pytest
from compare import rows_of

from telemetra.functions.encode import conform
from telemetra.operators import windows
from telemetra.plans import rollups
from telemetra.sinks import kafka as K
from telemetra.sinks.console import start_callback
from telemetra.sources.files import read_table
from telemetra.sources.schemas import KAFKA_RECORD_SCHEMA
from telemetra.streaming import jobs
from telemetra.streaming import rollups as SR
from telemetra.streaming import state as ST
from telemetra.streaming.sources import stream_parquet

ONCE = {"availableNow": True}


def _readings(spark, rows):
    return spark.createDataFrame(rows, "device string, part string, value long")


def test_a_batch_rewrites_only_the_buckets_it_changes(spark, tmp_path):
    # Made-up devices, one with a null in its key, updated by four batches; the third is replayed.
    path, want = str(tmp_path / "state"), {}
    upsert = ST.upsert_into_folder(spark, path, ["device", "part"], buckets=5)
    assert ST.read_state(spark, path) is None
    upsert(_readings(spark, []), 0)
    assert ST.read_state(spark, path) is None
    batches = [[(f"d{i}", "a", i) for i in range(40)], [("d3", "a", -3), ("d3", "a", -3), ("new", "b", 1)],
               [("d3", "a", -4)], [("d7", "a", -7)]]
    parts = []
    for n, rows in enumerate(batches, 1):
        for _ in range(2 if n == 3 else 1):
            upsert(_readings(spark, rows), n)
        want |= {row[:2]: row for row in rows}
        assert rows_of(ST.read_state(spark, path)) == Counter(want.values())
        parts.append(ST._parts(spark, path, ST._newest_version(spark, path, 99)))
    assert all(0 < sum(a[n] != b[n] for n in a) <= len(rows) for a, b, rows in zip(parts, parts[1:], batches[1:]))
    left = sum(len([f for f in os.listdir(f"{path}/data/{d}") if f.startswith("_part=")]) for d in os.listdir(f"{path}/data"))
    assert left <= 2 * 5 + 1  # the last two versions, and what a replay wrote for one bucket
    # A list without its mark of success was never finished: readers and later runs pass over it.
    unfinished = tmp_path / "state" / "versions" / "9-0-stopped"
    unfinished.mkdir()
    assert rows_of(ST.read_state(spark, path)) == Counter(want.values())
    ST.upsert_into_folder(spark, path, ["device", "part"], buckets=3)(_readings(spark, [("d1", "a", 100)]), 10)
    assert rows_of(ST.read_state(spark, path)) == Counter((want | {("d1", "a"): ("d1", "a", 100)}).values())


def test_windows_written_before_a_stop_are_not_published_again(spark, small, tmp_path):
    folder, topic = str(tmp_path / "records"), str(tmp_path / "topic")
    records = read_table(spark, small, "broker_records")
    middle = records.selectExpr("percentile_approx(timestamp, 0.5)").first()[0]
    spark.createDataFrame([], "value string").write.parquet(topic)
    stops = iter([True, False, False, False])

    def run():
        maxima = SR.event_time_rollup(stream_parquet(spark, folder, KAFKA_RECORD_SCHEMA), "10 seconds",
                                      measures=windows.maxima_measures())

        def write(batch, batch_id):
            values = K.rollup_kafka_records(batch, "kafka_data").select("value")
            stopping = not batch.isEmpty() and next(stops)
            (values.limit(30) if stopping else values).write.mode("append").parquet(topic)
            if stopping:
                raise RuntimeError("stopped between the write and the checkpoint")

        published = lambda since: K.read_rollup_records(spark.read.parquet(topic)).where(f"window_start >= '{since}'")
        start_callback(conform(maxima, K.ROLLUP_KAFKA_SCHEMA), jobs.unpublished_only(write, published),
                       str(tmp_path / "checkpoint"), trigger=ONCE).awaitTermination()

    records.where(records.timestamp <= middle).coalesce(1).write.parquet(folder)
    with pytest.raises(Exception, match="stopped between"):
        run()
    assert spark.read.parquet(topic).count() == 30
    run()
    records.where(records.timestamp > middle).coalesce(1).write.mode("append").parquet(folder)
    run()
    got = rows_of(K.read_rollup_records(spark.read.parquet(topic)))
    whole = rows_of(conform(windows.tumbling_rollup(rollups.telemetry(spark, small), measures=windows.maxima_measures()),
                            K.ROLLUP_KAFKA_SCHEMA))
    assert max(got.values()) == 1 and not got - whole
    last = max(row[2] for row in whole)
    assert all(row[2] > last - dt.timedelta(seconds=15) for row in whole - got)


def test_two_streams_on_one_console_go_on_where_they_stopped(spark, small, tmp_path):
    records = read_table(spark, small, "broker_records")
    folders = [str(tmp_path / name) for name in ("first", "second")]

    def run():
        streams = [stream_parquet(spark, folder, KAFKA_RECORD_SCHEMA) for folder in folders]
        query = jobs.start_merged_inspection(*streams, str(tmp_path / "checkpoint"), ONCE)
        query.awaitTermination()
        return [sum(p["sources"][n]["numInputRows"] for p in query.recentProgress) for n in range(2)]

    for n, folder in enumerate(folders):
        records.limit(20 + n).coalesce(1).write.parquet(folder)
    assert run() == [20, 21]
    records.limit(5).coalesce(1).write.mode("append").parquet(folders[1])
    assert run() == [0, 5]


def test_records_of_one_batch_fall_in_the_windows_of_their_arrival(spark, small, tmp_path):
    folder, ends = str(tmp_path / "records"), str(tmp_path / "ends")
    records = read_table(spark, small, "broker_records").limit(90)
    for n in range(3):
        records.where(f"offset % 3 = {n}").coalesce(1).write.mode("append").parquet(folder)
    arrivals = [1_700_000_000, 1_700_000_003, 1_700_000_060]
    files = sorted(name for name in os.listdir(folder) if name.endswith(".parquet"))
    for name, arrival in zip(files, arrivals):
        os.utime(f"{folder}/{name}", (arrival, arrival))
    rollup = SR.arrival_time_rollup(stream_parquet(spark, folder, KAFKA_RECORD_SCHEMA), SR.end_stream(spark, ends))
    output, checkpoint = str(tmp_path / "output"), str(tmp_path / "checkpoint")
    SR.write_parquet(rollup, output, checkpoint).awaitTermination()
    landed = SR.timed_by_arrival(spark.read.schema(KAFKA_RECORD_SCHEMA).parquet(folder))
    SR.announce_end(landed, ends, SR.ARRIVAL_DELAY, windows.TUMBLING_SIZE)
    SR.write_parquet(rollup, output, checkpoint).awaitTermination()
    from telemetra.operators.telemetry import typed_telemetry

    got = rows_of(spark.read.schema(rollup.schema).parquet(output))
    assert got == rows_of(windows.tumbling_rollup(typed_telemetry(landed)))
    starts = {row[1] for row in got}
    assert starts == {dt.datetime.fromtimestamp(t, dt.timezone.utc).replace(tzinfo=None) for t in (1_700_000_000, 1_700_000_060)}


CONSOLE_RUN = """
import sys
from pyspark.sql import functions as F
from telemetra.session import build_session
from telemetra.sinks.console import start_console
folder = sys.argv[1]
spark = build_session("local[2]", extra={"spark.driver.maxResultSize": "1m"})
# Made-up rows, several megabytes of them.
rows = spark.range(0, 200_000, 1, 4).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
rows.write.parquet(f"{folder}/rows")
counts = spark.readStream.schema(rows.schema).parquet(f"{folder}/rows").groupBy("id", "text").count()
query = start_console(counts, f"{folder}/checkpoint", "update", num_rows=3, trigger={"availableNow": True})
query.awaitTermination()
print("groups kept:", sum(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress[-1:]))
"""


def test_the_console_brings_only_the_shown_rows_to_the_driver(tmp_path):
    done = subprocess.run([sys.executable, "-c", CONSOLE_RUN, str(tmp_path)], capture_output=True, text=True, timeout=600,
                          env=os.environ | {"PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))})
    assert done.returncode == 0, done.stderr[-2000:]
    assert "groups kept: 200000" in done.stdout
    assert sum(line.startswith("|") for line in done.stdout.splitlines()) == 1 + 3
