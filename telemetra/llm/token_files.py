"""Counting the tokens of each document in flat token files.

Such a file holds nothing but token ids of a fixed width, one document after the
other, with an end-of-document id after each; there is no index. Files are cut into
blocks that are searched for end ids all at once. A document may run over several
blocks, so a running maximum over the blocks of a file carries the last end forward.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.llm.batches import ship_package

BLOCK_TOKENS = 1 << 19


def find_ends(batches: Iterator[pa.RecordBatch], width: int, end_id: int, block: int) -> Iterator[pa.RecordBatch]:
    """For each block, the positions of end ids in the file; a last document without one ends with the file."""
    for batch in batches:
        ends = []
        for at, total, data in zip(*(batch.column(c).to_pylist() for c in ("block", "tokens", "data"))):
            ids = np.frombuffer(data, f"<u{width}")
            found = np.flatnonzero(ids == end_id) + at * block
            if at * block + len(ids) == total and len(ids) and ids[-1] != end_id:
                found = np.append(found, total)
            ends.append(found)
        yield pa.RecordBatch.from_arrays(
            [batch.column("file"), batch.column("block"), pa.array(ends, pa.list_(pa.int64()))],
            names=["file", "block", "ends"])


def count_tokens(spark: SparkSession, folder: str, end_id: int, width: int = 2,
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Per document: file, document (its number there, from 0), start (its first token) and n_tokens.

    The end id itself isn't counted, so an empty document has 0 tokens. ``width`` is the
    bytes of an id, stored with the lowest byte first; a broken last id is ignored. A
    file may be as large as Spark's binary reader allows, 2 GB. Empty files hold no
    documents.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(folder).select(
        F.col("path").alias("file"), F.floor(F.col("length") / width).alias("tokens"), "content")
    blocks = files.where("tokens > 0").select("file", "tokens", "content", F.explode(
        F.sequence(F.lit(0), F.floor((F.col("tokens") - 1) / block_tokens))).alias("block"))
    size = block_tokens * width
    data = F.expr(f"substring(content, cast(block * {size} + 1 as int), "
                  f"cast(least({size}, tokens * {width} - block * {size}) as int))")
    ends = blocks.select("file", "tokens", "block", data.alias("data")).mapInArrow(
        lambda batches: find_ends(batches, width, end_id, block_tokens), "file string, block long, ends array<long>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("file", "ends", F.coalesce(F.max(F.array_max("ends")).over(before) + 1, F.lit(0)).alias("begun"),
                          F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"))
    each = carried.select("file", "documents", F.posexplode(F.expr(
        "transform(ends, (stop, i) -> struct(if(i = 0, begun, get(ends, i - 1) + 1) as start, stop))")).alias("at", "span"))
    return each.select("file", (F.col("documents") + F.col("at")).alias("document"), "span.start",
                       (F.col("span.stop") - F.col("span.start")).alias("n_tokens"))
