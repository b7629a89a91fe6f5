"""Landed-message deduplication: landing retries and broker redeliveries.

Landing retries repeat a whole row under the same ``landing_seq``; those are
collapsed first. A QoS redelivery is a row with ``dup`` true whose topic and
payload bytes equal those of a kept original (``dup`` false) that arrived no
later and at most ``window`` earlier; such rows are dropped. Other ``dup`` rows
(whose original was never landed) are kept.

The redelivery search is a range join written as an equi-join: originals are
keyed by ``(topic, payload, bucket)`` with buckets as wide as the window, and
each ``dup`` row probes its own bucket and the one before. Only ``dup`` rows are
expanded, and no key can gather more rows than one window of one device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.operators.rows import materialize
from telemetra.sources.schemas import LANDED_SCHEMA

REDELIVERY_WINDOW_SECONDS = 10
LANDED_COLUMNS = [f.name for f in LANDED_SCHEMA.fields]


def collapse_retries(landed: DataFrame) -> DataFrame:
    """One row per ``landing_seq`` (retried rows are exact copies)."""
    return landed.dropDuplicates(["landing_seq"])


def drop_redeliveries(kept: DataFrame, window_seconds: int = REDELIVERY_WINDOW_SECONDS) -> DataFrame:
    """Drop ``dup`` rows that repeat a kept original within the window."""
    width = window_seconds * 1_000_000
    us = F.unix_micros("arrived_at")
    originals = kept.where(~F.col("dup")).select(
        "topic", "payload", us.alias("_o_us"), F.floor(us / width).alias("_bucket"))
    dups = kept.where(F.col("dup")).select(
        "landing_seq", "topic", "payload", us.alias("_d_us"),
        F.explode(F.array(F.floor(us / width), F.floor(us / width) - 1)).alias("_bucket"))
    cond = ((dups["topic"] == originals["topic"]) & (dups["payload"] == originals["payload"])
            & (dups["_bucket"] == originals["_bucket"])
            & (originals["_o_us"] <= dups["_d_us"]) & (originals["_o_us"] >= dups["_d_us"] - width))
    redelivered = dups.join(originals, cond, "left_semi").select("landing_seq").distinct()
    return kept.join(redelivered, "landing_seq", "left_anti")


def landed_dedup(landed: DataFrame, window_seconds: int = REDELIVERY_WINDOW_SECONDS) -> DataFrame:
    """Landed rows without retries and redeliveries; columns of the landing table.

    The collapsed rows are read three times (originals, redeliveries, result),
    so they are materialised once.
    """
    kept = materialize(collapse_retries(landed))
    return drop_redeliveries(kept, window_seconds).select(*LANDED_COLUMNS)
