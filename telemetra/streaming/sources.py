"""Streaming inputs: Kafka, or folders (or single files) of Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from telemetra.sources.files import TABLE_SCHEMAS, stream_parquet, table_path


def file_stream_path(path: str) -> str:
    """A path Spark's file stream source accepts.

    The source reads folders and glob patterns; a single file is addressed as a
    glob that matches only itself.
    """
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One of the known tables as a stream (files are picked up as they land)."""
    return stream_parquet(spark, file_stream_path(table_path(tables_dir, name)), TABLE_SCHEMAS[name],
                          max_files_per_trigger)
