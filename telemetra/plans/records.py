"""Jobs over Kafka records: sources, decoding, quarantine, offsets and record traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timefmt import utc_hour
from telemetra.operators import offsets as O
from telemetra.operators import telemetry as TM
from telemetra.operators import traffic as TR
from telemetra.session import new_work_dir
from telemetra.sinks.files import write_table
from telemetra.sources.files import read_table, spread
from telemetra.sources.kafka import DEVICE_ROUTE_PREFIX, raw_text, topic_predicate
from telemetra.sources.schemas import READING_COLUMNS

DEFAULT_GROUP = "rollup-db"  # consumer group the database rollup job commits as
TELEMETRY_SQL = "SELECT * FROM telemetry WHERE data1 < 100"  # the inspection query


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "broker_records")


def parsed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records for jobs that parse every value (spread over all cores)."""
    return spread(records(spark, tables_dir))


def kafka_raw_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record values as text; NULL and non-UTF-8 values are skipped."""
    return raw_text(records(spark, tables_dir))


def kafka_json_source(spark: SparkSession, tables_dir: str, topics: list[str] | None = None) -> DataFrame:
    """Typed telemetry of the chosen topics (default: every device route)."""
    src = parsed_records(spark, tables_dir)
    if topics is not None:
        src = src.where(topic_predicate(topics))
    return TM.typed_telemetry(src)


def json_decode_coercing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record decoded leniently, with an ``is_bad`` flag."""
    return TM.decoded_view(parsed_records(spark, tables_dir), strict=False)


def json_decode_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record decoded accepting only JSON integers, with an ``is_bad`` flag."""
    return TM.decoded_view(parsed_records(spark, tables_dir), strict=True)


def bad_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write device-route records that cannot be typed to a quarantine folder; read it back."""
    bad = TM.quarantine(parsed_records(spark, tables_dir))
    path = new_work_dir(spark, "quarantine")
    write_table(bad, path)
    return spark.read.schema(bad.schema).parquet(path)


def typed_schema_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared columns of the typed telemetry table, in order, with SQL types."""
    typed = TM.typed_telemetry(records(spark, tables_dir))
    rows = [(i + 1, f.name, f.dataType.simpleString().upper()) for i, f in enumerate(typed.schema.fields)]
    return spark.createDataFrame(rows, "position INT, name STRING, type STRING")


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed telemetry rows as JSON objects with explicit nulls and UTC millisecond times."""
    from telemetra.functions.encode import encode_json

    typed = TM.typed_telemetry(parsed_records(spark, tables_dir))
    return typed.select(encode_json(typed.columns, millis=True).alias("json"))


WRITE_SPREAD = 64  # tasks a single route and hour may be written by


def telemetry_table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land typed telemetry partitioned by route and hour; replays are written once.

    One shuffle does both jobs: rows are hashed by route, hour and a bucket of
    their record id, so copies of a record meet in one task (and are dropped
    there) and each route-hour is written by at most ``WRITE_SPREAD`` tasks,
    which bounds both the files per folder and the share of a hot route.
    """
    typed = TM.typed_telemetry(parsed_records(spark, tables_dir), keep_ids=True)
    rows = typed.select("*", utc_hour("ts").alias("hour_start"),
                        F.pmod(F.xxhash64("partition", "offset"), F.lit(WRITE_SPREAD)).alias("_bucket"))
    keys = ["kafka_topic", "hour_start", "_bucket"]
    deduped = (rows.repartition(*keys)
               .dropDuplicates([*keys, "partition", "offset"])
               .drop("_bucket"))
    path = new_work_dir(spark, "telemetry_table")
    write_table(deduped, path, partition_by=["kafka_topic", "hour_start"])
    return spark.read.schema(deduped.schema).parquet(path).select(*deduped.columns)


def resume_from_offsets(spark: SparkSession, tables_dir: str, group_id: str = DEFAULT_GROUP) -> DataFrame:
    """Records at or after the group's latest committed offset per partition."""
    return O.resume_from(records(spark, tables_dir), read_table(spark, tables_dir, "group_offsets"), group_id)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group's latest commit trails the end of each partition."""
    return O.consumer_lag(records(spark, tables_dir), read_table(spark, tables_dir, "group_offsets"))


def offset_commit_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a partition's offset backwards."""
    return O.commit_regressions(read_table(spark, tables_dir, "group_offsets"))


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records older than an earlier-offset record of their partition, with the lateness."""
    return O.late_records(records(spark, tables_dir))


def route_partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per Kafka topic and partition and their share of the topic."""
    return TR.route_partition_skew(records(spark, tables_dir))


def route_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and bytes per Kafka topic and 5-second window of record time."""
    return TR.route_window_counts(records(spark, tables_dir))


def schema_drift_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undeclared member names that device records carry, per Kafka topic."""
    src = parsed_records(spark, tables_dir).where(F.col("topic").startswith(DEVICE_ROUTE_PREFIX))
    return TR.schema_drift(src, ["topic", *READING_COLUMNS])


def bridge_broker_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed vs stored volumes per route and UTC hour."""
    return TR.reconcile(spread(read_table(spark, tables_dir, "mqtt_messages")), records(spark, tables_dir))


def sql_over_tables(spark: SparkSession, tables_dir: str, view: str = "telemetry",
                    query: str = TELEMETRY_SQL) -> DataFrame:
    """Register typed telemetry under a name, print its schema, answer a SQL query."""
    typed = TM.typed_telemetry(parsed_records(spark, tables_dir))
    typed.createOrReplaceTempView(view)
    spark.table(view).printSchema()
    return spark.sql(query)


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what some of the jobs above return; the tests compare the jobs with it.

READABLE_VALUES_SQL = """
SELECT topic AS kafka_topic, partition, "offset", decode(value) AS text
FROM broker_records WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL
"""

TELEMETRY_COLUMNS_SQL = """
SELECT * FROM (VALUES (1, 'topic', 'STRING'), (2, 'data1', 'INT'), (3, 'data2', 'INT'),
  (4, 'data3', 'INT'), (5, 'data4', 'INT'), (6, 'data5', 'INT'), (7, 'data6', 'INT'),
  (8, 'data7', 'INT'), (9, 'data8', 'INT'), (10, 'data9', 'INT'), (11, 'data10', 'INT'),
  (12, 'ts', 'TIMESTAMP')) AS t(position, name, type)
"""

_LATEST_COMMITS = """
latest AS (
  SELECT group_id, topic, partition, committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                                 ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM group_offsets WHERE committed_offset IS NOT NULL) WHERE rn = 1)
"""

RESUMED_RECORDS_SQL = "WITH " + _LATEST_COMMITS + """
SELECT r.topic AS kafka_topic, r.partition, r."offset", r.key, r.value, r."timestamp"
FROM broker_records r JOIN latest l ON r.topic = l.topic AND r.partition = l.partition
WHERE l.group_id = 'rollup-db' AND r."offset" >= l.committed_offset
"""

COMMIT_LAG_SQL = "WITH " + _LATEST_COMMITS + """,
ends AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM broker_records GROUP BY topic, partition)
SELECT l.group_id, l.topic AS kafka_topic, l.partition, l.committed_offset, e.end_offset,
       CASE WHEN e.end_offset IS NOT NULL THEN greatest(e.end_offset - l.committed_offset, 0) END AS lag
FROM latest l LEFT JOIN ends e ON l.topic = e.topic AND l.partition = e.partition
"""

BACKWARD_COMMITS_SQL = """
WITH o AS (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, partition
                                        ORDER BY committed_at, committed_offset) AS prev_offset
  FROM group_offsets WHERE committed_offset IS NOT NULL)
SELECT group_id, topic AS kafka_topic, partition, committed_at, prev_offset, committed_offset
FROM o WHERE committed_offset < prev_offset
"""

OUT_OF_ORDER_RECORDS_SQL = """
WITH r AS (
  SELECT topic, partition, "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM broker_records)
SELECT topic AS kafka_topic, partition, "offset", "timestamp",
       (epoch_us(prior) - epoch_us("timestamp")) // 1000 AS lateness_ms
FROM r WHERE prior > "timestamp"
"""

PARTITION_SPREAD_SQL = """
SELECT topic AS kafka_topic, partition, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM broker_records GROUP BY topic, partition
"""

RECORDS_PER_WINDOW_SQL = """
SELECT topic AS kafka_topic,
       to_timestamp(epoch_us("timestamp") // 5000000 * 5) AS window_start,
       to_timestamp(epoch_us("timestamp") // 5000000 * 5 + 5) AS window_end,
       count(*) AS records, coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes
FROM broker_records GROUP BY ALL
"""
