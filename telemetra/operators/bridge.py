"""The device-message bridge: subscription filter, depth guard, routing, envelope.

The bridge turns landed MQTT messages into Kafka records. A message is kept when
its path matches a subscription filter and has at least three levels (checked
before the payload is parsed); its payload must be one UTF-8 JSON object, which
becomes the record value with the device path added as member ``topic``. The
record goes to Kafka topic ``k_`` + the first three levels, keyed by that name.
Payloads that are not JSON objects are quarantined with a reason instead of
stopping the job.

It is one stateless stage: no shuffle anywhere, so it scales with the number of
input splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions import payloads as P
from telemetra.functions import topics as TP
from telemetra.operators.rows import materialize, select_where

# One bridge's own subscription is configuration, compiled into a single pattern;
# a longer one is refused. Matching against a table of lists has no such limit.
MAX_FILTERS = 100_000
# Largest number of matching pairs of list and path sent to every task.
BROADCAST_MATCHES = 500_000


def load_filter_lists(sub_lists: DataFrame, list_ids: list[int] | None = None,
                      max_filters: int = MAX_FILTERS) -> dict[int, list[str]]:
    """Subscription lists as ``{list_id: [filter, ...]}`` (items trimmed, empties dropped).

    The table is small configuration; its size is checked before it is brought
    to the driver.
    """
    df = sub_lists if list_ids is None else sub_lists.where(F.col("list_id").isin(list_ids))
    rows = df.select("list_id", "sub_topics").limit(max_filters + 1).collect()
    if len(rows) > max_filters:
        raise ValueError(f"more than {max_filters} subscription lists")
    lists: dict[int, list[str]] = {}
    for row in rows:
        lists.setdefault(row["list_id"], []).extend(TP.split_filter_list(row["sub_topics"]))
    if sum(len(v) for v in lists.values()) > max_filters:
        raise ValueError(f"more than {max_filters} subscription filters")
    return lists


def subscribed(landed: DataFrame, filters: list[str]) -> DataFrame:
    """Rows whose path matches any filter, each kept once."""
    return landed.where(TP.matches_any("topic", filters))


def tag_with_lists(landed: DataFrame, sub_lists: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (list, landed row) where the row's path matches a filter of the list.

    Filters with wildcards at the same levels have one shape. A path can match a filter
    only if both agree at the levels that are literal in its shape, so all filters of all
    lists are found by one equality join, on the distinct paths. The few shapes that occur
    become the join's keys; the number of lists and filters doesn't change the plan.
    """
    columns = columns or landed.columns
    item = F.explode(F.split("sub_topics", ",", -1)).alias("_filter")
    filters = (sub_lists.select(F.col("list_id").cast("long").alias("list_id"), item)
               .select("list_id", F.trim("_filter").alias("_filter")).where("_filter != ''").distinct()
               .withColumn("_shape", TP.filter_shape("_filter")).where(F.col("_shape").isNotNull()))
    shapes = sorted(row[0] for row in filters.select("_shape").distinct().collect())
    if not shapes:
        return landed.select(F.lit(None).cast("long").alias("list_id"), *columns).where(F.lit(False))

    def keys(path: str, fits) -> F.Column:
        """The key under each shape that ``fits``."""
        parts = TP.levels(path)
        return F.explode(F.filter(F.array([
            F.when(fits(shape), F.struct(F.lit(shape).alias("shape"), TP.literal_levels(parts, shape).alias("levels")))
            for shape in shapes]), lambda key: key.isNotNull())).alias("_key")

    wanted = filters.select("list_id", keys("_filter", lambda shape: F.col("_shape") == shape))
    paths = landed.select("topic").distinct().select("topic", keys("topic", lambda shape: TP.fits_shape("topic", shape)))
    matches = materialize(paths.join(wanted, "_key").select("list_id", "topic").distinct())
    if matches.count() <= BROADCAST_MATCHES:  # then the messages need not be exchanged
        matches = F.broadcast(matches)
    return landed.select(*columns, F.col("topic").alias("_path")).join(
        matches.withColumnRenamed("topic", "_path"), "_path").select("list_id", *columns)


def depth_guard(landed: DataFrame, min_levels: int = TP.ROUTE_DEPTH) -> DataFrame:
    """Rows whose path has at least ``min_levels`` levels; the payload is not read."""
    return landed.where(TP.has_route_depth("topic", min_levels))


def _with_shape_and_envelope(guarded: DataFrame) -> DataFrame:
    with_env = P.with_envelope(guarded, "payload", "topic", "value")
    return with_env


def bridge_records(landed: DataFrame, filters: list[str] | None) -> DataFrame:
    """Kafka records ``landing_seq, kafka_topic, key, value`` for forwarded messages.

    ``filters=None`` forwards every path (no subscription filter).
    """
    src = landed if filters is None else subscribed(landed, filters)
    guarded = depth_guard(src)
    with_env = _with_shape_and_envelope(guarded)
    route = TP.route_topic("topic")
    return select_where(with_env, F.col("value").isNotNull(),
                        ["landing_seq", route.alias("kafka_topic"), route.alias("key"), "value"])


def records_from_landing(landed: DataFrame, route_prefix: str) -> DataFrame:
    """Landed messages of some routes in the shape of the Kafka records that the bridge makes of them.

    The landing sequence stands in for the offset and the arrival for the record time.
    """
    guarded = depth_guard(landed).where(TP.route_topic("topic").startswith(route_prefix))
    with_env = P.with_envelope(guarded.select("landing_seq", "topic", "payload", "arrived_at"), "payload", "topic", "value")
    return select_where(with_env, F.col("value").isNotNull(), [
        TP.route_topic("topic").alias("topic"), F.lit(0).alias("partition"), F.col("landing_seq").alias("offset"),
        F.col("value").cast("binary").alias("value"), F.col("arrived_at").alias("timestamp")])


def forwarded(landed: DataFrame, filters: list[str] | None) -> DataFrame:
    """Landed rows the bridge forwards (all columns kept), for volume reports."""
    src = landed if filters is None else subscribed(landed, filters)
    guarded = depth_guard(src)
    shaped = guarded.select("*", P.is_object_payload("payload").alias("_obj"))
    return select_where(shaped, F.col("_obj"), guarded.columns)


def rejects(landed: DataFrame) -> DataFrame:
    """Rows that pass the depth guard but whose payload is not one JSON object."""
    guarded = depth_guard(landed)
    shaped = guarded.select("landing_seq", "topic", "payload", P.payload_shape("payload").alias("shape"))
    reason = (F.when(F.col("shape") == P.NOT_UTF8, F.lit("not_utf8"))
              .when(F.col("shape") == P.NOT_JSON, F.lit("not_json"))
              .when(F.col("shape") == P.OTHER_JSON, F.lit("not_object")))
    return select_where(shaped, F.col("shape") != P.OBJECT,
                        ["landing_seq", "topic", "payload", reason.alias("reason")])


def route_map(landed: DataFrame) -> DataFrame:
    """Each distinct path with its route (NULL below three levels)."""
    return landed.select("topic").distinct().select("topic", TP.route_topic("topic").alias("kafka_topic"))


def route_collisions(landed: DataFrame) -> DataFrame:
    """Routes that more than one distinct three-level prefix maps to."""
    prefixes = (landed.where(TP.has_route_depth("topic"))
                .select(TP.route_topic("topic").alias("kafka_topic"),
                        TP.route_prefix("topic").alias("prefix"))
                .distinct())
    grouped = prefixes.groupBy("kafka_topic").agg(F.array_sort(F.collect_list("prefix")).alias("prefixes"))
    return (grouped.where(F.size("prefixes") > 1)
            .select("kafka_topic", F.size("prefixes").cast("long").alias("n_prefixes"), "prefixes"))
