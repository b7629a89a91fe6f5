"""A consumer group's own commits: each batch is written first and committed afterwards.

Spark's checkpoint holds a stream's progress, but lag monitors and other readers of the
group look at its commit log. The log is a folder of small tables, one for each batch, in
the columns of the ``group_offsets`` table. Commits are only added and never move back.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetra.operators.offsets import BROADCAST_PARTITIONS, latest_commits
from telemetra.session import list_names
from telemetra.sinks.console import start_callback
from telemetra.sources.schemas import GROUP_OFFSET_SCHEMA

PARTITION = ["kafka_topic", "partition"]
START_SCHEMA = "kafka_topic STRING, partition INT, start_offset BIGINT"


def read_commits(spark: SparkSession, log: str) -> DataFrame:
    """All commits of all groups in a log folder."""
    return spark.read.schema(GROUP_OFFSET_SCHEMA).option("recursiveFileLookup", "true").parquet(log)


def partition_ends(records: DataFrame) -> DataFrame:
    """The offset after the last record of every partition."""
    return records.groupBy(F.col("topic").alias("kafka_topic"), "partition").agg((F.max("offset") + 1).alias("end"))


class GroupLog:
    """The commits of one group: the latest of each partition, kept up to date while batches are committed.

    A log has as many latest commits as Kafka has partitions, so they fit on the driver.
    """

    def __init__(self, spark: SparkSession, path: str, group_id: str):
        self.spark, self.path, self.group_id = spark, path, group_id
        own = read_commits(spark, path).where((F.col("group_id") == group_id) & F.col("committed_offset").isNotNull())
        latest = own.groupBy("topic", "partition").agg(
            F.max(F.struct(F.unix_micros("committed_at").alias("at"), "committed_offset")).alias("last"))
        self.latest = {(row.topic, row.partition): (row["last"].committed_offset, row["last"].at or 0)
                       for row in latest.collect()}

    def commit(self, ends: DataFrame, name: str) -> None:
        """Commit each partition's ``end`` where it is ahead of the group; a repeated ``name`` replaces its commits.

        No commit is dated before the one it follows, even where clocks differ.
        """
        now, rows = time.time_ns() // 1000, []
        for row in ends.collect():
            place = (row.kafka_topic, row.partition)
            before, at = self.latest.get(place, (-1, 0))
            if row.end > before:
                self.latest[place] = (row.end, max(now, at))
                rows.append((*place, *self.latest[place]))
        if rows:
            made = self.spark.createDataFrame(rows, "topic STRING, partition INT, committed_offset BIGINT, at BIGINT")
            (made.select(F.lit(self.group_id).alias("group_id"), "topic", "partition", "committed_offset",
                         F.timestamp_micros("at").alias("committed_at"))
             .coalesce(1).write.mode("overwrite").parquet(os.path.join(self.path, name)))


def start_positions(spark: SparkSession, path: str, records: DataFrame, log: str, group_id: str) -> DataFrame:
    """Where the group starts in each partition, saved in ``path`` by the first call and read by later ones.

    That is its latest commit, or the partition's end for a partition it has never committed.
    """
    if "_SUCCESS" not in list_names(spark, path):
        commits = latest_commits(read_commits(spark, log), group_id).drop("group_id")
        starts = partition_ends(records).join(commits, PARTITION, "left")
        (starts.select(*PARTITION, F.coalesce("committed_offset", "end").alias("start_offset"))
         .write.mode("overwrite").parquet(path))
    return spark.read.schema(START_SCHEMA).parquet(path)


def start_group(stream: DataFrame, records: DataFrame, log: str, group_id: str, work: str,
                write: Callable[[DataFrame, int], None], trigger: dict | None = None) -> StreamingQuery:
    """Read ``stream`` as ``group_id``: hand each batch's new records to ``write`` and then commit them.

    ``records`` is what the stream holds at the first start, and ``work`` a folder for this
    job's checkpoint and start. A batch that was written but not committed before a stop is written
    again under its number, so ``write`` must replace it. Batches must hold each partition's records in
    offset order, as Kafka gives them; partitions that appear later are read from their beginning.
    """
    spark = records.sparkSession
    starts = start_positions(spark, os.path.join(work, "start"), records, log, group_id)
    group, job = GroupLog(spark, log, group_id), os.path.basename(os.path.normpath(work))
    group.commit(starts.withColumnRenamed("start_offset", "end"), f"{job}-start")
    if len(group.latest) <= BROADCAST_PARTITIONS:
        starts = F.broadcast(starts)

    def run(batch: DataFrame, batch_id: int) -> None:
        placed = batch.withColumnRenamed("topic", "kafka_topic").join(starts, PARTITION, "left")
        fresh = placed.where(F.col("offset") >= F.coalesce("start_offset", F.lit(0)))
        fresh = fresh.withColumnRenamed("kafka_topic", "topic").select(*batch.columns)
        write(fresh, batch_id)
        group.commit(partition_ends(fresh), f"{job}-{batch_id}")

    return start_callback(stream, run, os.path.join(work, "checkpoint"), trigger=trigger or {"availableNow": True})
