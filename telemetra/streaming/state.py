"""Live device-state tables and running totals.

The latest value per device is a streaming aggregate (``max`` of an ordered
struct) kept in the state store; update mode emits only the devices that
changed in each micro-batch, and a per-batch callback upserts them into the
state table. The result does not depend on arrival order.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetra.operators import devices as D
from telemetra.operators.telemetry import typed_telemetry
from telemetra.session import delete_folder, list_names

#: Parts that a new state table is cut into; a batch rewrites those it changes.
BUCKETS = 64
PARTS = "bucket INT, folder STRING"


def latest_reading_updates(records: DataFrame) -> DataFrame:
    """Streaming latest typed reading per device (update mode)."""
    return D.last_reading(typed_telemetry(records, keep_ids=True))


def latest_status_updates(landed: DataFrame) -> DataFrame:
    """Streaming current status per device (update mode)."""
    return D.latest_status(landed)


def upsert_into_folder(spark: SparkSession, path: str, key: list[str],
                       buckets: int = BUCKETS) -> Callable[[DataFrame, int], None]:
    """A per-batch callback replacing rows of ``key`` in a Parquet state table.

    Rows lie in hashed buckets. A batch writes new files for the buckets it changes under
    ``<path>/data`` and then, under ``<path>/versions``, a list of the files that make up the
    table now. Readers follow the newest complete list, so they see whole versions, and a
    replayed batch starts from the version before it. A table keeps the number of buckets it began with.

    Files that neither of the last two versions has are deleted if this callback wrote them;
    those of an earlier run stay.
    """
    written: list[tuple[int, str]] = []

    def upsert(batch: DataFrame, batch_id: int) -> None:
        before = _newest_version(spark, path, batch_id)
        current = _parts(spark, path, before) if before else {}
        count = len(current) or buckets
        current = current or {n: None for n in range(count)}
        updates = batch.dropDuplicates(key).withColumn(
            "_bucket", F.pmod(F.xxhash64(*key), F.lit(count)).cast("int")).persist()
        try:
            changed = [row[0] for row in updates.select("_bucket").distinct().collect()]
            old = [os.path.join(path, "data", current[n], f"_part={n}") for n in changed if current[n]]
            merged = updates
            if old:
                kept = spark.read.schema(batch.schema).parquet(*old).join(updates.select(*key), key, "left_anti")
                merged = kept.select(*batch.columns, F.pmod(F.xxhash64(*key), F.lit(count)).cast("int").alias("_bucket")
                                     ).unionByName(updates)
            tries = sum(_order(name)[0] == batch_id for name in list_names(spark, os.path.join(path, "versions")))
            attempt = f"{batch_id}-{tries}-{uuid.uuid4().hex}"
            if changed:
                (merged.repartition("_bucket").withColumnRenamed("_bucket", "_part")
                 .write.partitionBy("_part").parquet(os.path.join(path, "data", attempt)))
        finally:
            updates.unpersist()
        shown = _newest_version(spark, path, 1 << 62)  # a replay's own first try, perhaps
        in_use = set(_parts(spark, path, shown).items()) if shown else set()
        parts = current | {n: attempt for n in changed}
        (spark.createDataFrame(list(parts.items()), PARTS).coalesce(1)
         .write.parquet(os.path.join(path, "versions", attempt)))
        in_use |= set(parts.items())
        for part in [part for part in written if part not in in_use]:
            delete_folder(spark, os.path.join(path, "data", part[1], f"_part={part[0]}"))
            written.remove(part)
        written.extend((n, attempt) for n in changed)

    return upsert


def _order(version: str) -> tuple[int, int]:
    """The batch that made a version, and how many tries of it came before."""
    batch, tries, _ = version.split("-")
    return int(batch), int(tries)


def _newest_version(spark: SparkSession, path: str, before: int) -> str | None:
    """The list of files of the last complete version made by a batch before ``before``."""
    folder = os.path.join(path, "versions")
    for name in sorted(list_names(spark, folder), key=_order, reverse=True):
        if _order(name)[0] < before and "_SUCCESS" in list_names(spark, os.path.join(folder, name)):
            return name
    return None


def _parts(spark: SparkSession, path: str, version: str) -> dict[int, str | None]:
    """Where each bucket of a version lies; one entry for each bucket."""
    rows = spark.read.schema(PARTS).parquet(os.path.join(path, "versions", version)).collect()
    return {row["bucket"]: row["folder"] for row in rows}


def read_state(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of a state table written by :func:`upsert_into_folder`; None if it has no rows."""
    version = _newest_version(spark, path, 1 << 62)
    parts = _parts(spark, path, version) if version else {}
    files = [os.path.join(path, "data", folder, f"_part={n}") for n, folder in parts.items() if folder]
    return spark.read.parquet(*files) if files else None


def running_count(landed: DataFrame) -> DataFrame:
    """All messages since the start; complete mode reports the running total per batch."""
    return landed.agg(F.count(F.lit(1)).alias("messages"))


def start_running_count(landed: DataFrame, table_name: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the running total in an in-memory table; the total survives restarts via the checkpoint."""
    return (running_count(landed).writeStream.format("memory").queryName(table_name)
            .outputMode("complete").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
