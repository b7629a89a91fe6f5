"""The SQL rollup table: text bounds, audits, upserts and range backfills.

The table has no key. Replays append exact repeats and rewrites add rows with
the same device window but other values. These operators keep it correct
without a database-side key: merges and backfills are computed as whole new
table contents (or staged rows plus a set-based statement) and committed at once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.timefmt import SECOND_TEXT, parse_utc_text, utc_text

DB_COLUMNS = ["topic", "window_start", "window_end", "g_data1", "g_data2",
              "acc_data1", "acc_data2", "data1xdata2"]
MATCH_KEY = ["topic", "window_start", "window_end"]

BOUND_FORMAT = "%Y-%m-%d %H:%M:%S"


def to_database_rows(rollup: DataFrame) -> DataFrame:
    """Rollup rows with window bounds as UTC text to the second."""
    return rollup.select(
        "topic", utc_text("window_start", SECOND_TEXT).alias("window_start"),
        utc_text("window_end", SECOND_TEXT).alias("window_end"),
        F.col("g_data1").cast("int"), F.col("g_data2").cast("int"),
        F.col("acc_data1").cast("long"), F.col("acc_data2").cast("long"),
        F.col("data1xdata2").cast("long"))


def replay_audit(table: DataFrame) -> DataFrame:
    """Device windows stored more than once: row copies and distinct variants."""
    return (table.groupBy(*MATCH_KEY)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct(F.struct(*DB_COLUMNS)).alias("variants"))
            .where(F.col("copies") > 1))


def compare_with_fresh(table: DataFrame, fresh: DataFrame) -> DataFrame:
    """Device windows whose stored rows disagree with the fresh rollup, with a ``status``.

    ``missing`` windows are not stored, ``extra`` ones only stored, and in those that
    ``differs`` some stored row has other values. NULL equals NULL. Both sides meet in one
    aggregate, so repeated rows and hot devices shrink before the shuffle.
    """
    measures = F.struct(*[c for c in DB_COLUMNS if c not in MATCH_KEY])
    side = lambda rows, stored: rows.select(*MATCH_KEY, measures.alias("_row"), F.lit(stored).alias("_stored"))
    grouped = side(table, True).unionByName(side(fresh, False)).groupBy(*MATCH_KEY).agg(
        F.max("_stored").alias("_any_stored"), F.min("_stored").alias("_all_stored"),
        F.min("_row").alias("_least"), F.max("_row").alias("_most"))
    status = (F.when(~F.col("_any_stored"), "missing").when(F.col("_all_stored"), "extra")
              .when(~F.col("_least").eqNullSafe(F.col("_most")), "differs"))
    return grouped.select(*MATCH_KEY, status.alias("status")).where("status is not null")


def reformat_bounds(table: DataFrame) -> DataFrame:
    """Distinct bound pairs parsed as UTC instants and rendered to the second."""
    pairs = table.select("window_start", "window_end").distinct()
    return pairs.select(
        "window_start", "window_end",
        utc_text(parse_utc_text("window_start"), SECOND_TEXT).alias("start_text"),
        utc_text(parse_utc_text("window_end"), SECOND_TEXT).alias("end_text"))


def _null_safe_key_match(left: DataFrame, right: DataFrame):
    cond = None
    for k in MATCH_KEY:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def merge_upsert(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """The table after merging ``fresh`` rows on ``(topic, window_start, window_end)``.

    A key present among fresh rows holds exactly its fresh row; other existing
    rows stay, with exact repeats reduced to one. Merging the same fresh rows
    again changes nothing.
    """
    fresh = fresh.select(*DB_COLUMNS)
    keys = fresh.select(*MATCH_KEY)
    untouched = existing.select(*DB_COLUMNS).join(keys, _null_safe_key_match(existing, keys), "left_anti")
    return untouched.distinct().unionByName(fresh)


def backfill_range(existing: DataFrame, fresh: DataFrame, start: str, end: str) -> DataFrame:
    """The table with the windows starting in ``[start, end)`` (UTC text) recomputed.

    Rows outside the range, or whose bound text does not parse, stay unchanged,
    repeats included; the range's rows are replaced by the fresh rollup's. Bounds
    not written ``yyyy-MM-dd HH:mm:ss``, or in the wrong order, raise a ValueError.
    """
    if datetime.strptime(start, BOUND_FORMAT) > datetime.strptime(end, BOUND_FORMAT):
        raise ValueError(f"the range starts at {start}, after its end {end}")
    lo, hi = parse_utc_text(F.lit(start)), parse_utc_text(F.lit(end))
    ws = parse_utc_text("window_start")
    outside = existing.select(*DB_COLUMNS).where(ws.isNull() | (ws < lo) | (ws >= hi))
    inside = fresh.select(*DB_COLUMNS).where((ws >= lo) & (ws < hi))
    return outside.unionByName(inside)
