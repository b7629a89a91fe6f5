"""Window rollup jobs over typed device telemetry read from Kafka records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators import windows
from telemetra.operators.bridge import records_from_landing
from telemetra.operators.telemetry import typed_telemetry
from telemetra.sources.files import read_table, spread
from telemetra.sources.kafka import DEVICE_ROUTE_PREFIX


def telemetry(spark: SparkSession, tables_dir: str, keep_ids: bool = False) -> DataFrame:
    """Typed telemetry of every device route in ``broker_records``."""
    return typed_telemetry(spread(read_table(spark, tables_dir, "broker_records")), keep_ids=keep_ids)


def tumbling_rollup(spark: SparkSession, tables_dir: str, size: str = windows.TUMBLING_SIZE) -> DataFrame:
    """Per device and 5-second window: peak and total of two readings and their peak product."""
    return windows.tumbling_rollup(telemetry(spark, tables_dir), size=size)


def rollup_rebuild_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5-second rollup straight from landed messages, for times whose Kafka records have expired."""
    landed = spread(read_table(spark, tables_dir, "mqtt_messages"))
    typed = typed_telemetry(records_from_landing(landed, DEVICE_ROUTE_PREFIX), keep_ids=True)
    # landing retries go once only the readings are left to shuffle
    readings = typed.select("offset", "topic", "ts", "data1", "data2").dropDuplicates(["offset"])
    return windows.tumbling_rollup(readings)


def session_rollup(spark: SparkSession, tables_dir: str, gap_seconds: float = 1.0) -> DataFrame:
    """The same five measures per device burst; a burst ends after more than 1 s of silence."""
    return windows.session_rollup(telemetry(spark, tables_dir), gap_seconds=gap_seconds)


def telemetry_with_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry(spark, tables_dir, keep_ids=True)


KAFKA_RESULT_TOPIC = "kafka_data"  # topic the maxima rollup is published to


def conform_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-second maxima cast by position to the Kafka result table's columns."""
    from telemetra.functions.encode import conform
    from telemetra.sinks.kafka import ROLLUP_KAFKA_SCHEMA

    maxima = windows.tumbling_rollup(telemetry(spark, tables_dir), measures=windows.maxima_measures())
    return conform(maxima, ROLLUP_KAFKA_SCHEMA)


def rollup_to_kafka(spark: SparkSession, tables_dir: str, topic: str = KAFKA_RESULT_TOPIC) -> DataFrame:
    """The unkeyed JSON records the maxima rollup publishes: ``kafka_topic, value``."""
    from telemetra.sinks.kafka import rollup_kafka_records

    return rollup_kafka_records(conform_to_schema(spark, tables_dir), topic)


def rollup_to_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the database rollup job appends: five measures with text bounds."""
    from telemetra.operators.rollup_table import to_database_rows

    return to_database_rows(windows.tumbling_rollup(telemetry(spark, tables_dir)))
