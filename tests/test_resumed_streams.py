"""Streams that are stopped and started again: the bridge, group commits and session rollups."""

from __future__ import annotations

import os

import pytest
from compare import rows_of
from pyspark.sql import functions as F

from telemetra.operators import bridge as B
from telemetra.operators.offsets import latest_commits, resume_from
from telemetra.plans import rollups, streams
from telemetra.sources.files import read_parquet, read_table, table_path
from telemetra.sources.landed import stream_landed
from telemetra.sources.schemas import LANDED_SCHEMA
from telemetra.streaming import bridge as SB
from telemetra.streaming import offsets as OF
from telemetra.streaming import rollups as SR
from telemetra.streaming.sources import table_stream

LANDING_FILES = ("mqtt_messages", "landing_file_2", "landing_file_3")


class Stopped(Exception):
    """Ends a job from inside a batch, as a lost driver would."""


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_bridge_forwards_each_message_once(spark, request, tables):
    folder = request.getfixturevalue(tables)
    landed = None
    for name in LANDING_FILES:  # the first file with a message counts
        own = read_parquet(spark, table_path(folder, name), LANDED_SCHEMA).dropDuplicates(["landing_seq"])
        landed = own if landed is None else landed.union(own.join(landed, "landing_seq", "left_anti").select(own.columns))
    filters = B.load_filter_lists(read_table(spark, folder, "sub_lists"), [101])[101]
    assert rows_of(streams.bridge_stream_resume(spark, folder)) == rows_of(B.bridge_records(landed, filters))


def test_batch_cut_off_after_its_output_is_written_again(spark, small, tmp_path):
    landing, output, checkpoint = (str(tmp_path / name) for name in ("landing", "output", "checkpoint"))
    landed = read_table(spark, small, "mqtt_messages")
    landed.write.parquet(landing)
    SB.start_once(stream_landed(spark, landing), ["data/#"], output, checkpoint).awaitTermination()
    os.remove(os.path.join(checkpoint, "commits", "0"))
    for name in os.listdir(os.path.join(checkpoint, "commits")):
        if name.endswith(".crc"):
            os.remove(os.path.join(checkpoint, "commits", name))
    landed.limit(50).write.mode("append").parquet(landing)  # landed again
    SB.start_once(stream_landed(spark, landing), ["data/#"], output, checkpoint).awaitTermination()
    once = landed.dropDuplicates(["landing_seq"])
    assert rows_of(SB.read_records(spark, output)) == rows_of(B.bridge_records(once, ["data/#"]))
    assert rows_of(SB.read_quarantine(spark, output)) == rows_of(B.rejects(B.subscribed(once, ["data/#"])))


def test_group_commits_follow_written_batches(spark, small, tmp_path):
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    records = read_table(spark, small, "broker_records")
    read_table(spark, small, "group_offsets").write.parquet(f"{log}/earlier")
    before = rows_of(OF.read_commits(spark, log))

    def run(job, fail=False):
        def write(batch, batch_id):
            batch.write.mode("overwrite").parquet(f"{out}/{job}/batch_id={batch_id}")
            if fail:
                raise Stopped
        OF.start_group(table_stream(spark, small, "broker_records"), records, log, "rollup-db", str(tmp_path / job),
                       write).awaitTermination()

    def read(job):
        return spark.read.schema(records.schema).parquet(f"{out}/{job}").select("topic", "partition", "offset")

    expected = rows_of(resume_from(records, read_table(spark, small, "group_offsets"), "rollup-db")
                       .select("kafka_topic", "partition", "offset"))
    def behind():
        commits = latest_commits(OF.read_commits(spark, log), "rollup-db")
        return commits.join(OF.partition_ends(records), OF.PARTITION).where("committed_offset < end").count()

    with pytest.raises(Exception, match="Stopped"):
        run("first", fail=True)
    assert rows_of(read("first")) == expected and behind() > 0  # written, but not committed
    run("first")
    assert rows_of(read("first")) == expected and behind() == 0
    run("second")
    assert read("second").count() == 0
    after = rows_of(OF.read_commits(spark, log))
    assert not before - after and len(after) > len(before)


def test_group_offset_commit_result(spark, medium):
    rows = {(r.kafka_topic, r.partition): r for r in streams.group_offset_commit(spark, medium).collect()}
    records = read_table(spark, medium, "broker_records")
    commits = latest_commits(read_table(spark, medium, "group_offsets"), "rollup-db").collect()
    earlier = {(r.kafka_topic, r.partition): r.committed_offset for r in commits}
    offsets = records.groupBy("topic", "partition").agg(F.collect_list("offset").alias("all")).collect()
    assert len(rows) == len(offsets)
    for place in offsets:
        row, end = rows[place.topic, place.partition], max(place["all"]) + 1
        start = earlier.get((place.topic, place.partition), end)
        assert (row.start_offset, row.records, row.committed_offset) == (
            start, sum(o >= start for o in place["all"]), max(start, end))


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_streamed_sessions_equal_batch_sessions(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert rows_of(streams.session_rollup_stream(spark, folder)) == rows_of(rollups.session_rollup(spark, folder))


def test_late_rows_are_counted_over_all_runs(spark, small, tmp_path):
    records, folder = read_table(spark, small, "broker_records").where("topic like 'k_data%'"), str(tmp_path / "in")
    split = records.agg(F.expr("percentile_approx(timestamp, 0.5)")).first()[0]
    late = SR.LateRows()
    spark.streams.addListener(late)
    try:
        for part in (F.col("timestamp") > split, F.col("timestamp") <= split):
            records.where(part).coalesce(1).write.mode("append").parquet(folder)
            bursts = SR.session_rollup_stream(spark.readStream.schema(records.schema).parquet(folder), "1 second")
            query = SR.write_parquet(bursts, str(tmp_path / "out"), str(tmp_path / "ck"))
            query.awaitTermination()
        assert late.total(query) > 0
    finally:
        spark.streams.removeListener(late)
