"""Inspection jobs: typed telemetry of chosen routes, projected, filtered, merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators import tables as TB
from telemetra.operators.telemetry import typed_telemetry
from telemetra.sources.files import read_table, spread
from telemetra.sources.kafka import DEVICE_ROUTE_PREFIX, topic_predicate

INSPECTED_TOPIC = "k_datanorthline-5"  # route the inspection jobs show by default
READING_LIMIT = 100                    # inspection filter: data1 below this


def _typed(spark: SparkSession, tables_dir: str, topics=None, prefix=DEVICE_ROUTE_PREFIX,
           exclude=None) -> DataFrame:
    src = spread(read_table(spark, tables_dir, "broker_records")).where(topic_predicate(topics, prefix, exclude))
    return typed_telemetry(src)


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed telemetry projected to ``device, reading, counter, ts``."""
    return TB.select_aliased(_typed(spark, tables_dir),
                             {"device": "topic", "reading": "data1", "counter": "data2", "ts": "ts"})


def filter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed telemetry rows with ``data1`` below 100."""
    return TB.below(_typed(spark, tables_dir), "data1", READING_LIMIT)


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed telemetry with ``data1`` renamed ``data_1`` in place."""
    return TB.rename_strict(_typed(spark, tables_dir), {"data1": "data_1"})


def inspect_stream(spark: SparkSession, tables_dir: str, topic: str = INSPECTED_TOPIC) -> DataFrame:
    """One route's typed telemetry, ``data1`` below 100, ``data1`` shown as ``data_1``."""
    typed = _typed(spark, tables_dir, topics=[topic], prefix=None)
    typed.printSchema()
    return TB.rename_strict(TB.below(typed, "data1", READING_LIMIT), {"data1": "data_1"})


def _two_inputs(spark: SparkSession, tables_dir: str, first: list[str] | None) -> tuple[DataFrame, DataFrame]:
    first = first or [INSPECTED_TOPIC]
    a = _typed(spark, tables_dir, topics=first, prefix=None)
    b = _typed(spark, tables_dir, prefix=DEVICE_ROUTE_PREFIX, exclude=first)
    return a, b


def inspect_two_streams(spark: SparkSession, tables_dir: str, first: list[str] | None = None) -> DataFrame:
    """Typed telemetry of two route sets merged into one (schemas printed first)."""
    a, b = _two_inputs(spark, tables_dir, first)
    a.printSchema()
    b.printSchema()
    return TB.union_all(a, b)


def union_all_streams(spark: SparkSession, tables_dir: str, first: list[str] | None = None,
                      second: list[str] | None = None) -> DataFrame:
    """Two typed telemetry inputs merged by position, duplicates kept."""
    if second is None:
        a, b = _two_inputs(spark, tables_dir, first)
    else:
        a = _typed(spark, tables_dir, topics=first or [INSPECTED_TOPIC], prefix=None)
        b = _typed(spark, tables_dir, topics=second, prefix=None)
    return TB.union_all(a, b)
