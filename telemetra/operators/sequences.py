"""Ordered per-key sequences (previous row, running maximum, sessions) that stay
parallel when one key is hot.

A window function partitioned by device sends all of a device's rows to one
task; a device holding a third of the data would then be processed by a single
core. Here each key's rows are cut into chunks of its ordering value (time or
offset), and a chunk with more rows than a task's fair share is cut again at the
quantiles of its own rows, so a burst spreads over all tasks however short it is.
Window functions run per ``(key, chunk)``. The only per-key ordering left is over a
summary holding one row per chunk, which links each chunk to the chunks before it;
that summary is joined back on ``(key, chunk)``, the partitioning the rows already have.

Sessions need no ordered rows at all: rows of one key in the same stretch of time, no
longer than the gap that ends a session, belong together. They are aggregated before
the shuffle, and only these stretches are put in order.

Rows that several passes read are checkpointed to the session's shared checkpoint
folder: upstream work such as JSON decoding then runs once.

Keys passed to :func:`with_previous` and :func:`with_running_max_before` must
be non-NULL; :func:`session_aggregates` keeps a NULL key as its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.operators.rows import materialize as _materialize

TEN_MINUTES_MICROS = 10 * 60 * 1_000_000
CHUNK = "_chunk"
#: A task orders so many rows in a moment; chunks are not cut below that.
LEAST_ROWS = 100_000


def _chunked(df: DataFrame, keys: list[str], order_value: str, chunk_width: int, least_rows: int) -> DataFrame:
    """Checkpointed rows with the chunk that each belongs to; equal ordering values share one."""
    spark = df.sparkSession
    rows = _materialize(df.withColumn(CHUNK, F.floor(F.col(order_value) / F.lit(chunk_width)).cast("long")))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = max(rows.count() // tasks, least_rows)
    # At most as many chunks as there are tasks can exceed a task's share, so this table is always small.
    crowded = rows.groupBy(*keys, CHUNK).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > share)
    if crowded.isEmpty():
        return rows
    quantiles = [i / tasks for i in range(1, tasks)] or [0.5]
    cuts = (rows.join(F.broadcast(crowded), [*keys, CHUNK]).groupBy(*keys, CHUNK)
            .agg(F.array_distinct(F.percentile_approx(order_value, quantiles, 20 * tasks)).alias("_cuts")))
    piece = F.size(F.filter(F.coalesce("_cuts", F.array().cast("array<long>")), lambda cut: cut < F.col(order_value)))
    return (rows.join(F.broadcast(cuts), [*keys, CHUNK], "left")
            .select(*df.columns, F.struct(F.col(CHUNK).alias("stretch"), piece.alias("piece")).alias(CHUNK)))


def with_previous(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                  chunk_width: int, out: str = "prev", least_rows: int = LEAST_ROWS) -> DataFrame:
    """Add struct ``out`` holding ``order + carry`` of the previous row per key.

    Rows are ordered by ``order`` (its first column, a BIGINT such as epoch
    micros or an offset, also defines the chunks); ``out`` is NULL on each key's
    first row. Chunks of up to ``least_rows`` rows are never cut further.
    """
    rows = _chunked(df, keys, order[0], chunk_width, least_rows)
    row = F.struct(*[F.col(c) for c in order + carry])
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    local = rows.select("*", F.lag(row).over(w).alias("_prev_local"), F.row_number().over(w).alias("_rn"))
    last = rows.groupBy(*keys, CHUNK).agg(F.max(row).alias("_last"))
    linked = last.select(*keys, CHUNK, F.lag("_last").over(
        Window.partitionBy(*keys).orderBy(CHUNK)).alias("_prev_chunk_last"))
    joined = local.join(linked, on=[*keys, CHUNK], how="left")
    prev = F.when(F.col("_rn") == 1, F.col("_prev_chunk_last")).otherwise(F.col("_prev_local"))
    return joined.select(*df.columns, prev.alias(out))


def with_running_max_before(df: DataFrame, keys: list[str], order: str, value: str, chunk_width: int,
                            out: str = "prior_max", least_rows: int = LEAST_ROWS) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows earlier in ``order`` per key."""
    rows = _chunked(df, keys, order, chunk_width, least_rows)
    w = (Window.partitionBy(*keys, CHUNK).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, -1))
    local = rows.select("*", F.max(value).over(w).alias("_local_max"))
    per_chunk = rows.groupBy(*keys, CHUNK).agg(F.max(value).alias("_chunk_max"))
    linked = per_chunk.select(*keys, CHUNK, F.max("_chunk_max").over(
        Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    ).alias("_carry"))
    joined = local.join(linked, on=[*keys, CHUNK], how="left")
    return joined.select(*df.columns, F.greatest("_local_max", "_carry").alias(out))


def session_aggregates(df: DataFrame, key: str, time_col: str, gap_micros: int, measures: list[Column],
                       merged: list[Column], chunk_micros: int = TEN_MINUTES_MICROS) -> DataFrame:
    """One row per session: ``key``, ``session_start``, ``session_last`` and the measures.

    A session of a key starts at a row whose time is more than ``gap_micros``
    after the previous row's; rows exactly one gap apart stay together. A NULL
    key is its own group. ``measures`` aggregate rows and ``merged`` their results,
    by the names that ``measures`` gave them.
    """
    stretch = F.floor(F.unix_micros(time_col) / F.lit(max(gap_micros, 1)))
    together = df.groupBy(key, stretch.alias("_stretch")).agg(
        *measures, F.min(F.unix_micros(time_col)).alias("_t"), F.max(F.unix_micros(time_col)).alias("_until"))
    started = _session_starts(together.drop("_stretch"), key, gap_micros, chunk_micros)
    return started.groupBy(key, F.timestamp_micros("_start").alias("session_start")).agg(
        *merged, F.timestamp_micros(F.max("_until")).alias("session_last"))


def _session_starts(df: DataFrame, key: str, gap_micros: int, chunk_micros: int) -> DataFrame:
    """Adds ``_start``, the start of the session that each stretch from ``_t`` to ``_until`` belongs to."""
    t = "_t"
    rows = df.select("*", F.coalesce(F.col(key), F.lit("")).alias("_gk"), F.col(key).isNull().alias("_gn"),
                     F.floor(F.col(t) / F.lit(chunk_micros)).cast("long").alias(CHUNK))
    gkeys = ["_gk", "_gn"]
    w = Window.partitionBy(*gkeys, CHUNK).orderBy(t)
    marked = rows.select("*", F.lag("_until").over(w).alias("_before"))
    opens_inside = F.col("_before").isNotNull() & (F.col(t) - F.col("_before") > gap_micros)
    marked = marked.select("*", opens_inside.alias("_opens"))
    local = _materialize(marked.select("*", F.max(F.when(F.col("_opens"), F.col(t))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_local_start")))
    summary = local.groupBy(*gkeys, CHUNK).agg(
        F.min(t).alias("_cmin"), F.max("_until").alias("_cmax"),
        F.max(F.when(F.col("_opens"), F.col(t))).alias("_last_open"))
    ws = Window.partitionBy(*gkeys).orderBy(CHUNK)
    prev_max = F.lag("_cmax").over(ws)
    linked = summary.select(
        *gkeys, CHUNK, "_cmin", "_last_open",
        (prev_max.isNull() | (F.col("_cmin") - prev_max > gap_micros)).alias("_first_opens"))
    linked = linked.select(
        "*", F.max(F.coalesce("_last_open", F.when(F.col("_first_opens"), F.col("_cmin")))).over(
            ws.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    joined = local.join(linked.select(*gkeys, CHUNK, "_cmin", "_first_opens", "_carry"),
                        on=[*gkeys, CHUNK], how="left")
    start = F.coalesce("_local_start", F.when(F.col("_first_opens"), F.col("_cmin")), "_carry")
    return joined.select(*df.columns, start.alias("_start"))
