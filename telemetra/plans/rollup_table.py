"""Jobs that maintain the SQL rollup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators import rollup_table as RT
from telemetra.operators import windows
from telemetra.plans.rollups import telemetry
from telemetra.session import new_work_dir
from telemetra.sinks.files import write_table
from telemetra.sources.files import read_table

BACKFILL_FROM = "2025-06-02 00:10:00"  # default range recomputed by the backfill job (UTC)
BACKFILL_TO = "2025-06-02 00:20:00"


def _table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "db_rollups")


def _fresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RT.to_database_rows(windows.tumbling_rollup(telemetry(spark, tables_dir)))


def db_replay_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device windows stored more than once."""
    return RT.replay_audit(_table(spark, tables_dir))


def rollup_table_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device windows that are missing in the table, only stored there, or stored with other values."""
    return RT.compare_with_fresh(_table(spark, tables_dir), _fresh(spark, tables_dir))


def format_window_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bound texts re-rendered as UTC text to the second."""
    return RT.reformat_bounds(_table(spark, tables_dir))


def rollup_merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage fresh rollups, merge them into the table and return the merged table."""
    staged = new_work_dir(spark, "rollup_staging")
    fresh = _fresh(spark, tables_dir)
    write_table(fresh, staged)
    merged = RT.merge_upsert(_table(spark, tables_dir), spark.read.schema(fresh.schema).parquet(staged))
    target = new_work_dir(spark, "rollup_table")
    write_table(merged, target)
    return spark.read.schema(merged.schema).parquet(target)


def rollup_backfill_overwrite(spark: SparkSession, tables_dir: str, start: str = BACKFILL_FROM,
                              end: str = BACKFILL_TO) -> DataFrame:
    """Recompute the windows in ``[start, end)`` and replace exactly those rows, in one commit."""
    table = RT.backfill_range(_table(spark, tables_dir), _fresh(spark, tables_dir), start, end)
    target = new_work_dir(spark, "rollup_table")
    write_table(table, target)
    return spark.read.schema(table.schema).parquet(target)


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what some of the jobs above return; the tests compare the jobs with it.

STORED_TWICE_SQL = """
SELECT topic, window_start, window_end, count(*) AS copies,
       count(DISTINCT (topic, window_start, window_end, g_data1, g_data2, acc_data1, acc_data2, data1xdata2))
         AS variants
FROM db_rollups GROUP BY topic, window_start, window_end HAVING count(*) > 1
"""

BOUND_TEXTS_SQL = """
WITH p AS (SELECT DISTINCT window_start, window_end FROM db_rollups)
SELECT window_start, window_end,
       strftime(coalesce(try_strptime(window_start, '%Y-%m-%d %H:%M:%S'),
                         try_strptime(window_start, '%Y-%m-%d %H:%M:%S.%f')), '%Y-%m-%d %H:%M:%S') AS start_text,
       strftime(coalesce(try_strptime(window_end, '%Y-%m-%d %H:%M:%S'),
                         try_strptime(window_end, '%Y-%m-%d %H:%M:%S.%f')), '%Y-%m-%d %H:%M:%S') AS end_text
FROM p
"""
