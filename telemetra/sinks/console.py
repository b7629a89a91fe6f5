"""Console and per-batch callback sinks for running queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def show_batch(batch: DataFrame, batch_id: int, num_rows: int = 20) -> None:
    """Print the first ``num_rows`` rows of a micro-batch, untruncated.

    Ordering by row number reads every partition to its end, so that all window state is
    committed, while only the first rows of each leave the executors.
    """
    print(f"{'-' * 43}\nBatch: {batch_id}\n{'-' * 43}")
    batch.orderBy(F.monotonically_increasing_id()).show(num_rows, truncate=False)


def start_console(df: DataFrame, checkpoint: str, output_mode: str = "append", num_rows: int = 20,
                  trigger: dict | None = None) -> StreamingQuery:
    """Print each micro-batch (at most ``num_rows`` rows, untruncated) as it arrives.

    Spark's own console format sends all rows of a batch to the driver before it prints some.
    """
    return start_callback(df, lambda batch, batch_id: show_batch(batch, batch_id, num_rows), checkpoint, output_mode,
                          trigger)


def start_callback(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   output_mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Hand each micro-batch, as a DataFrame, to ``fn(batch_df, batch_id)``.

    ``fn`` runs on the driver but receives a distributed DataFrame: it should
    write it onward with DataFrame writers (JDBC, Kafka, files), never collect
    it. A batch is retried with the same ``batch_id`` after a failure, so ``fn``
    should be idempotent per ``batch_id``.
    """
    writer = (df.writeStream.foreachBatch(fn).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
