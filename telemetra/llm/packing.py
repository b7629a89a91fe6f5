"""Packing documents into training sequences by a grouping genetic algorithm.

Documents become token ids with an end id after each. One longer than a sequence
is cut so that only its first piece is short; full pieces fill a sequence each.
The other pieces are dealt at random into shards of a bounded number, and every
shard is evolved on several islands at once:

* a solution is a grouping of the shard's pieces into sequences;
* crossover injects whole well-filled sequences of one parent into the other,
  drops those of its sequences that hold a document twice, and puts the
  displaced documents back, largest first, where they fit best;
* between epochs each island's best solution migrates to its neighbour.

Null texts count as empty and make a piece of the end id alone. Repeated rows are
packed as often as they occur. An empty table gives an empty result.
"""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.batches import add_columns, numbered, ship_package
from telemetra.llm.tokens import encoder, read_vocabulary
from telemetra.operators.rows import materialize
from telemetra.sources.files import table_path

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces of a shard; enough that its one part-filled sequence hardly counts.
SHARD_PIECES = 8192
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 3, 2, 6, 4

PIECE = "struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>"


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document: all are full but the first."""
    first = (length - 1) % capacity + 1
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int, text: str = "text") -> DataFrame:
    """Each document's other columns with its pieces: number, first id, length and checksum of the ids."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        encode, end = encoder(vocabulary).encode, np.array([END_ID], "<u4").tobytes()
        rows = []
        for value in batch.column(text):
            ids = encode(value.as_py()) + end
            rows.append([(n, start, length, zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)]))
                         for n, (start, length) in enumerate(cut(len(ids) // 4, capacity))])
        fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
        return [pa.array(rows, pa.list_(pa.struct(fields)))]

    found = add_columns(documents, f"pieces array<{PIECE}>", compute).drop(text)
    others = [c for c in found.columns if c not in ("pieces", "piece", "start", "length", "ids_crc32")]
    return found.select(*others, F.inline("pieces"))


def best_fit(displaced: list[int], sizes: list[int], groups: list[list[int]], capacity: int) -> list[list[int]]:
    """Adds documents, largest first, each to the fullest sequence that still has room for it."""
    by_room: dict[int, list[list[int]]] = defaultdict(list)
    rooms = 0  # bit r is set while some sequence has room for exactly r ids
    for group in groups:
        room = capacity - sum(sizes[i] for i in group)
        by_room[room].append(group)
        rooms |= 1 << room
    for i in sorted(displaced, key=sizes.__getitem__, reverse=True):
        fitting = rooms >> sizes[i]
        if fitting:
            room = sizes[i] + (fitting & -fitting).bit_length() - 1
            group = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, group = capacity, []
            groups.append(group)
        group.append(i)
        room -= sizes[i]
        by_room[room].append(group)
        rooms |= 1 << room
    return groups


def fitness(groups: list[list[int]], sizes: list[int], capacity: int) -> float:
    """Fewer sequences are better; among equals, those whose free room lies together."""
    return -len(groups) + sum((sum(sizes[i] for i in g) / capacity) ** 2 for g in groups) / (len(groups) + 1)


def crossover(one: list[list[int]], other: list[list[int]], sizes: list[int], capacity: int,
              chance: random.Random) -> list[list[int]]:
    """Injects the well-filled sequences of ``other`` into ``one`` and repairs the rest."""
    fill = {n: sum(sizes[i] for i in g) for n, g in enumerate(other)}
    filled = sorted(fill, key=fill.get, reverse=True)[: max(1, len(other) // 2)]
    injected = [list(other[n]) for n in filled if chance.random() < 0.5]
    taken = {i for g in injected for i in g}
    kept = [list(g) for g in one if taken.isdisjoint(g)]
    displaced = [i for g in one if not taken.isdisjoint(g) for i in g if i not in taken]
    return best_fit(displaced, sizes, injected + kept, capacity)


def evolve(sizes: list[int], visitors: list[list[list[int]]], capacity: int, seed: int) -> list[list[int]]:
    """The best grouping after some generations; stops at once when no grouping can be better."""
    chance = random.Random(seed)
    least = -(-sum(sizes) // capacity)
    people = visitors + [best_fit(list(range(len(sizes))), sizes, [], capacity)]
    while len(people) < POPULATION and min(map(len, people)) > least:
        early = chance.sample(range(len(sizes)), len(sizes) // 4)
        groups = best_fit(early, sizes, [], capacity)
        people.append(best_fit(list(set(range(len(sizes))) - set(early)), sizes, groups, capacity))
    score = lambda groups: fitness(groups, sizes, capacity)
    for _ in range(GENERATIONS):
        people.sort(key=score, reverse=True)
        if len(people[0]) <= least:
            break
        children = [crossover(*chance.sample(people, 2), sizes, capacity, chance) for _ in range(POPULATION // 2)]
        people = sorted(people + children, key=score, reverse=True)[:POPULATION]
    return max(people, key=score)


def evolve_islands(frames: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """One epoch of each island: its best grouping as a sequence number and a place for every piece."""
    for frame in frames:
        rows = []
        for row in frame.itertuples(index=False):
            sizes = [int(n) for n in row.sizes]
            visitors = []
            for solution in (row.own, row.visitor):
                if solution is not None:
                    groups: dict[int, list[int]] = defaultdict(list)
                    for i, n in enumerate(solution):
                        groups[int(n)].append(i)
                    visitors.append(list(groups.values()))
            best = evolve(sizes, visitors, capacity, hash((row.shard, row.island, len(visitors))))
            sequence, place = np.zeros(len(sizes), np.int32), np.zeros(len(sizes), np.int64)
            for n, group in enumerate(best):
                at = 0
                for i in group:
                    sequence[i], place[i] = n, at
                    at += sizes[i]
            rows.append((row.shard, row.island, row.sizes, sequence, place, fitness(best, sizes, capacity)))
        yield pd.DataFrame(rows, columns=["shard", "island", "sizes", "own", "places", "score"])


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the sequence that each goes to and its offset there.

    ``pieces`` has a column ``length`` of 1 to ``capacity`` and must read the same
    each time, as a table or a checkpoint does.
    """
    ship_package(pieces.sparkSession)
    marked = pieces.withColumn("_row", F.monotonically_increasing_id())
    full = marked.where(F.col("length") == capacity).select(
        *pieces.columns, (-F.col("_row") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = marked.where(F.col("length") < capacity)
    shards = 1 + rest.count() // SHARD_PIECES
    dealt = (rest.groupBy(F.pmod(F.xxhash64("_row"), F.lit(shards)).alias("shard"))
             .agg(F.collect_list(F.struct(*pieces.columns)).alias("items")))
    dealt = materialize(dealt)
    none = F.lit(None).cast("array<int>")
    islands = dealt.select("shard", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                           F.expr("transform(items, i -> i.length)").alias("sizes"),
                           none.alias("own"), none.alias("visitor"))
    ring = Window.partitionBy("shard").orderBy("island")
    whole_ring = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    schema = "shard long, island int, sizes array<long>, own array<int>, places array<long>, score double"
    for epoch in range(EPOCHS):
        if epoch:
            islands = islands.select("shard", "island", "sizes", "own", F.coalesce(
                F.lag("own").over(ring), F.last("own").over(whole_ring)).alias("visitor"))
        islands = islands.mapInPandas(lambda frames: evolve_islands(frames, capacity), schema)
    best = islands.groupBy("shard").agg(F.max_by(F.struct("own", "places"), F.struct("score", "island")).alias("best"))
    packed = (dealt.join(best, "shard")
              .select("shard", F.inline(F.arrays_zip("items", F.col("best.own").alias("sequence"),
                                                     F.col("best.places").alias("place"))))
              .select("items.*", (F.shiftleft("shard", 32) + F.col("sequence")).alias("sequence_id"),
                      F.col("place").alias("offset")))
    return full.unionByName(packed)


def pack_documents(documents: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer_file: str | None = None,
                   text: str = "text") -> DataFrame:
    """Where every piece of every document goes: all columns but the text, then piece, start, length,
    ids_crc32 (checksum of its ids as little-endian 32-bit integers), sequence_id and offset.

    Columns of those names in ``documents`` are replaced, all others are kept.
    """
    results = ["piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    documents, names, (column,) = numbered(documents, results, text)
    pieces = token_pieces(documents, read_vocabulary(tokenizer_file), capacity, column)
    return pack(materialize(pieces), capacity).toDF(*[name for name in names if name != text], *results)


def packed_sequences(spark, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack_documents(documents.select("doc_id", "text")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
