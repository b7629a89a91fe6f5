"""Batch and streaming reads of Parquet tables with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from telemetra.sources import schemas

TABLE_SCHEMAS = {
    "mqtt_messages": schemas.LANDED_SCHEMA,
    "broker_records": schemas.KAFKA_RECORD_SCHEMA,
    "sub_lists": schemas.SUB_LIST_SCHEMA,
    "group_offsets": schemas.GROUP_OFFSET_SCHEMA,
    "db_rollups": schemas.DB_ROLLUP_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Batch read; column pruning and filters reach the Parquet scan."""
    return spark.read.schema(schema).parquet(path)


def stream_parquet(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of Parquet files, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give CPU-heavy work (JSON parsing) at least one task per core.

    A large input already has many splits and is returned unchanged. A small one
    held in a single file split would otherwise be parsed by one task; it is
    redistributed round-robin first.
    """
    if df.isStreaming:
        return df
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) cannot count
        # splits; the data source's own splitting applies.
        return df
    if splits >= target:
        return df
    return df.repartition(target)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the known tables, read with its declared schema."""
    return read_parquet(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name])
