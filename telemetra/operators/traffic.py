"""Traffic statistics over landed messages and Kafka records.

All of these are single aggregations: Spark computes a partial aggregate in
every map task before the shuffle, so a hot device or route adds one row per
task, not one row per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions import payloads as P
from telemetra.functions import topics as TP
from telemetra.functions.timefmt import utc_hour
from telemetra.operators.rows import select_where
from telemetra.operators.windows import TUMBLING_SIZE

STATUS_KINDS = ["status", "alarm"]  # first path levels of device state messages
ONE_KB = 1024


def message_type_mix(landed: DataFrame) -> DataFrame:
    """Messages and bytes per first path level and payload shape."""
    return (landed.select(TP.first_level("topic").alias("first_level"),
                          P.payload_shape("payload").alias("shape"),
                          F.length("payload").alias("_bytes"))
            .groupBy("first_level", "shape")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("_bytes").cast("long").alias("bytes")))


def payload_size_stats(landed: DataFrame) -> DataFrame:
    """Payload sizes per first path level, with the count over 1 KB."""
    size = F.length("payload")
    return (landed.select(TP.first_level("topic").alias("first_level"), size.alias("_n"))
            .groupBy("first_level")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.max("_n").cast("long").alias("max_bytes"),
                 F.avg("_n").alias("mean_bytes"),
                 F.count(F.when(F.col("_n") > ONE_KB, 1)).alias("over_1kb")))


def redelivery_rate(landed: DataFrame) -> DataFrame:
    """Per gateway: rows, distinct landing sequence numbers, redeliveries, QoS mix."""
    return (landed.groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("landing_seq").alias("distinct_seq"),
                 F.count(F.when(F.col("dup"), 1)).alias("dup_rows"),
                 *[F.count(F.when(F.col("qos") == q, 1)).alias(f"qos{q}") for q in (0, 1, 2)]))


def top_devices(landed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` paths with the most messages; ties go to the smaller path.

    Counting is a partial aggregate; ranking orders only the per-path counts, and
    ``k`` bounds what reaches the final single task.
    """
    counts = landed.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))
    total = landed.select(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("messages").desc(), F.col("topic").asc()).limit(k)
    ranked = top.select("*", F.row_number().over(
        Window.orderBy(F.col("messages").desc(), F.col("topic").asc())).cast("int").alias("rank"))
    return ranked.select("rank", "topic", "messages", (F.col("messages") / total).alias("share"))


def status_alarm_counts(landed: DataFrame) -> DataFrame:
    """Status and alarm messages per kind, device and UTC hour, with bare-text counts."""
    kind = TP.first_level("topic")
    rows = landed.where(kind.isin(STATUS_KINDS)).select(
        kind.alias("kind"), TP.device_of("topic").alias("device"),
        utc_hour("arrived_at").alias("hour_start"),
        (~P.is_object_payload("payload")).alias("_text"))
    return (rows.groupBy("kind", "device", "hour_start")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("_text"), 1)).alias("text_payloads")))


def route_partition_skew(records: DataFrame) -> DataFrame:
    """Records per Kafka topic and partition, with each partition's share of its topic."""
    per_partition = (records.groupBy(F.col("topic").alias("kafka_topic"), "partition")
                     .agg(F.count(F.lit(1)).alias("records"),
                          F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
                          F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset")))
    topic_total = F.sum("records").over(Window.partitionBy("kafka_topic"))
    return per_partition.select("kafka_topic", "partition", "records",
                                (F.col("records") / topic_total).alias("share"),
                                "null_keys", "min_offset", "max_offset")


def route_window_counts(records: DataFrame, size: str = TUMBLING_SIZE) -> DataFrame:
    """Records and value bytes per Kafka topic and 5-second window of record time."""
    grouped = (records.groupBy(F.col("topic").alias("kafka_topic"),
                               F.window("timestamp", size).alias("_w"))
               .agg(F.count(F.lit(1)).alias("records"),
                    F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("long").alias("bytes")))
    return grouped.select("kafka_topic", F.col("_w.start").alias("window_start"),
                          F.col("_w.end").alias("window_end"), "records", "bytes")


def routed_counts(forwarded_rows: DataFrame) -> DataFrame:
    """Bridge output per route and UTC hour: messages, distinct paths, payload bytes."""
    return (forwarded_rows
            .select(TP.route_topic("topic").alias("kafka_topic"), utc_hour("arrived_at").alias("hour_start"),
                    "topic", F.length("payload").alias("_n"))
            .groupBy("kafka_topic", "hour_start")
            .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("topic").alias("devices"),
                 F.sum("_n").cast("long").alias("bytes")))


def reconcile(landed: DataFrame, records: DataFrame) -> DataFrame:
    """Per route and UTC hour: messages landed for it vs records present in Kafka."""
    routable = landed.where(TP.has_route_depth("topic")).select(
        "topic", "arrived_at", P.is_object_payload("payload").alias("_obj"))
    landed_counts = (select_where(routable, F.col("_obj"), ["topic", "arrived_at"])
                     .groupBy(TP.route_topic("topic").alias("kafka_topic"),
                              utc_hour("arrived_at").alias("hour_start"))
                     .agg(F.count(F.lit(1)).alias("landed")))
    stored = (records.groupBy(F.col("topic").alias("kafka_topic"),
                              utc_hour("timestamp").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("stored")))
    both = landed_counts.join(stored, ["kafka_topic", "hour_start"], "full_outer")
    return both.select("kafka_topic", "hour_start",
                       F.coalesce("landed", F.lit(0)).alias("landed"),
                       F.coalesce("stored", F.lit(0)).alias("stored"),
                       (F.coalesce("stored", F.lit(0)) - F.coalesce("landed", F.lit(0))).alias("diff"))


def schema_drift(records: DataFrame, declared: list[str]) -> DataFrame:
    """Top-level member names beyond ``declared``, with records holding each, per topic."""
    text = P.trimmed(P.utf8_text("value"))
    staged = records.select(F.col("topic").alias("kafka_topic"), text.alias("_t"))
    staged = staged.select("kafka_topic", "_t", P.object_keys("_t").alias("_k"),
                           P.strictly_valid("_t").alias("_ok"))
    objects = select_where(staged, P.is_single_object("_t", "_k", "_ok"),
                           ["kafka_topic", F.col("_k").alias("_keys")])
    names = objects.select("kafka_topic", F.explode(F.array_distinct("_keys")).alias("member"))
    return (names.where(~F.col("member").isin(declared))
            .groupBy("kafka_topic", "member").agg(F.count(F.lit(1)).alias("records")))


def envelope_topic_conflicts(landed: DataFrame) -> DataFrame:
    """Object payloads whose own ``topic`` member is not a string equal to the path."""
    guarded = landed.where(TP.has_route_depth("topic"))
    text = P.trimmed(P.utf8_text("payload"))
    staged = guarded.select("landing_seq", "topic", text.alias("_t"))
    staged = staged.select("*", P.object_keys("_t").alias("_k"), P.strictly_valid("_t").alias("_ok"))
    # The last of repeated members is the one a JSON reader keeps.
    own = F.element_at(F.filter(P.member_texts("_t"), lambda m: m["key"] == "topic"), -1)["value"]
    holds = P.is_single_object("_t", "_k", "_ok") & F.array_contains("_k", "topic")
    found = select_where(staged, holds, ["landing_seq", "topic", F.coalesce(own, F.lit("null")).alias("payload_topic")])
    return found.where("payload_topic != topic")
