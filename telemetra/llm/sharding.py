"""Shuffling a table into shards of exact sizes.

How many rows each input partition sends to each shard is drawn at once, from the
multivariate hypergeometric distribution: the counts that a uniform shuffle of all
rows would give. Every partition then permutes its own rows and deals them out by
these counts, the rows are exchanged, and the receivers permute them again.

Only the matrix of counts is made on the driver; it has one row for each partition.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.sources.files import table_path

#: Rows that one task sorts when a shard is permuted.
CHUNK_ROWS = 50_000
#: numpy draws exactly from populations up to this size.
EXACT_POPULATION = 10**9
#: Bits that a row's number within its partition takes in Spark's row ids.
ROW_BITS = 33


def draw(good: int, bad: int, taken: int, random: np.random.Generator) -> int:
    """How many of ``taken`` rows, drawn without return, are among the ``good`` ones."""
    total = good + bad
    if total < EXACT_POPULATION or 0 in (good, bad, taken):
        return int(random.hypergeometric(good, bad, taken)) if taken else 0
    mean = taken * good / total
    spread = np.sqrt(mean * (bad / total) * ((total - taken) / max(total - 1, 1)))
    low, high = max(0, taken - bad, int(mean - 12 * spread) - 2), min(good, taken, int(mean + 12 * spread) + 2)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(taken - k) - np.log(k + 1) - np.log(bad - taken + k + 1)
    weight = np.concatenate([[0], np.cumsum(steps)])
    weight = np.cumsum(np.exp(weight - weight.max()))
    return low + int(np.searchsorted(weight, random.random() * weight[-1], "right"))


def draw_row(room: np.ndarray, rows: int, random: np.random.Generator) -> np.ndarray:
    """How many of ``rows`` go to each shard, given each shard's free places."""
    sent, left = np.zeros(len(room), np.int64), int(room.sum())
    for shard, places in enumerate(room.tolist()):
        left -= places
        sent[shard] = draw(places, left, rows, random)
        rows -= int(sent[shard])
    return sent


def communication_matrix(rows: list[int], sizes: list[int], seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; its sums are ``rows`` and ``sizes``.

    Halving the partitions again and again keeps most draws within small populations.
    """
    random, matrix = np.random.default_rng(seed), np.zeros((len(rows), len(sizes)), np.int64)
    open_ = [(0, len(rows), np.array(sizes, np.int64))]
    while open_:
        first, stop, room = open_.pop()
        if stop - first == 1:
            matrix[first] = room
        elif stop > first:
            middle = (first + stop) // 2
            left = draw_row(room, sum(rows[first:middle]), random)
            open_ += [(first, middle, left), (middle, stop, room - left)]
    return matrix


def shuffle_into_shards(table: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """``table`` with ``shard`` (0 to shards - 1) and ``slot``, each row's place there without gaps.

    Shard sizes differ by one row at most, and every order of the rows is equally
    likely. ``table`` must read the same each time, as files or a checkpoint do;
    otherwise the job fails. Any columns may be null and rows may repeat. Columns
    named shard or slot are replaced.
    """
    table = table.drop("shard", "slot")
    spark, columns = table.sparkSession, table.columns
    counts = dict(table.groupBy(F.spark_partition_id().alias("p")).count().collect())
    total, partitions = sum(counts.values()), sorted(counts)
    sizes = [total // shards + (shard < total % shards) for shard in range(shards)]
    matrix = communication_matrix([counts[p] for p in partitions], sizes, seed)
    ends = spark.createDataFrame([(p, row.tolist()) for p, row in zip(partitions, np.cumsum(matrix, axis=1))],
                                 "_partition int, _ends array<long>")
    if matrix.nbytes < 8 << 20:
        ends = F.broadcast(ends)

    # each partition in an order of its own; the row ids made after the sort count along it
    own = table.select(F.struct(*columns).alias("_row"), F.monotonically_increasing_id().alias("_id"))
    own = own.withColumn("_key", F.xxhash64("_id", F.lit(seed))).sortWithinPartitions("_key")
    own = own.withColumn("_order", F.monotonically_increasing_id())
    own = own.withColumn("_partition", F.shiftright("_order", ROW_BITS).cast("int"))
    rank = F.col("_order").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    changed = F.raise_error(F.lit("the table changed between two reads")).cast("int")
    dealt = own.join(ends, "_partition", "left").select(
        "_row", "_key", F.size(F.filter("_ends", lambda end: end <= rank)).alias("shard"))
    dealt = dealt.withColumn("shard", F.when(F.col("shard").between(0, shards - 1), F.col("shard")).otherwise(changed))
    chunks = 1 + total // shards // CHUNK_ROWS
    dealt = dealt.withColumn("_chunk", F.pmod(F.xxhash64("_key"), F.lit(chunks)))
    before = Window.partitionBy("shard").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "_chunk").count().select(
        "shard", "_chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_chunk").orderBy(F.xxhash64("_key", F.lit(seed)), "_key")
    return (dealt.withColumn("_place", F.row_number().over(within) - 1).join(starts, ["shard", "_chunk"])
            .select("_row.*", "shard", (F.col("_start") + F.col("_place")).alias("slot")))


def sharded_documents(spark, tables_dir: str, shards: int = 16) -> DataFrame:
    """All documents shuffled into 16 shards whose row counts differ by one at most."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(documents.select("doc_id", "text"), shards).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
