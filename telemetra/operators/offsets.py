"""Consumer-group offsets and record ordering in Kafka partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.operators.sequences import with_running_max_before

# Offsets per chunk when ordering a partition's records (see operators.sequences).
OFFSET_CHUNK = 1_000_000
# Largest number of partition start offsets sent to every task instead of shuffled.
BROADCAST_PARTITIONS = 1_000_000


def latest_commits(group_offsets: DataFrame, group_id: str | None = None) -> DataFrame:
    """Per group, topic and partition: the latest commit with an offset.

    Latest is the greatest ``committed_at``, ties broken by the larger offset.
    Output: ``group_id, kafka_topic, partition, committed_offset``.
    """
    commits = group_offsets.where(F.col("committed_offset").isNotNull())
    if group_id is not None:
        commits = commits.where(F.col("group_id") == group_id)
    latest = commits.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("_c"))
    return latest.select("group_id", F.col("topic").alias("kafka_topic"), "partition",
                         F.col("_c.committed_offset").alias("committed_offset"))


def resume_from(records: DataFrame, group_offsets: DataFrame, group_id: str) -> DataFrame:
    """Records at or after the group's latest committed offset of their partition.

    Partitions without a usable commit start at the end of the log and yield
    nothing. The commit table holds one row per partition after grouping, and the
    join is an equi-join on ``(topic, partition)`` plus an offset bound; beyond
    the broadcast bound, adaptive execution splits skewed partitions of the join.
    """
    starts = latest_commits(group_offsets, group_id).select(
        "kafka_topic", "partition", F.col("committed_offset").alias("_start"))
    # One row per Kafka partition: broadcast when counted small, so a hot
    # partition's records are never gathered into one join task.
    if starts.count() <= BROADCAST_PARTITIONS:
        starts = F.broadcast(starts)
    recs = records.select(F.col("topic").alias("kafka_topic"), "partition", "offset", "key", "value",
                          "timestamp")
    joined = recs.join(starts, ["kafka_topic", "partition"], "inner")
    return joined.where(F.col("offset") >= F.col("_start")).drop("_start")


def consumer_lag(records: DataFrame, group_offsets: DataFrame) -> DataFrame:
    """Per group and partition: latest commit, end of log and how far it trails."""
    ends = (records.groupBy(F.col("topic").alias("kafka_topic"), "partition")
            .agg((F.max("offset") + 1).alias("end_offset")))
    commits = latest_commits(group_offsets)
    joined = commits.join(ends, ["kafka_topic", "partition"], "left")
    lag = F.when(F.col("end_offset").isNotNull(),
                 F.greatest(F.col("end_offset") - F.col("committed_offset"), F.lit(0)))
    return joined.select("group_id", "kafka_topic", "partition", "committed_offset", "end_offset",
                         lag.alias("lag"))


def commit_regressions(group_offsets: DataFrame) -> DataFrame:
    """Commits that moved a partition's offset backwards, in commit order."""
    commits = group_offsets.where(F.col("committed_offset").isNotNull())
    w = Window.partitionBy("group_id", "topic", "partition").orderBy("committed_at", "committed_offset")
    prev = commits.select("*", F.lag("committed_offset").over(w).alias("prev_offset"))
    return (prev.where(F.col("committed_offset") < F.col("prev_offset"))
            .select("group_id", F.col("topic").alias("kafka_topic"), "partition", "committed_at",
                    "prev_offset", "committed_offset"))


def late_records(records: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Records older than some earlier-offset record of their partition, and by how much."""
    recs = records.select(F.col("topic").alias("kafka_topic"), "partition", "offset", "timestamp",
                          F.unix_micros("timestamp").alias("_us"))
    prior = with_running_max_before(recs, ["kafka_topic", "partition"], "offset", "_us", chunk)
    return (prior.where(F.col("prior_max") > F.col("_us"))
            .select("kafka_topic", "partition", "offset", "timestamp",
                    F.floor((F.col("prior_max") - F.col("_us")) / 1000).cast("long").alias("lateness_ms")))

