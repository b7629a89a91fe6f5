"""Drawing documents that resemble a target, by importance resampling.

Features are runs of one to three words, counted in hashed buckets. A bucket that is
fuller in the target than in the documents raises the weight of the documents that use
it, and a document's weight plus random noise (Gumbel's) decides the draw, so that the
draw follows the target's distribution without repeating a document.

A feature's bucket is the CRC-32 of its text, and the CRC of a longer text follows from
that of its parts. Few words make up most of a corpus: their CRC states, and those of
pairs of the most frequent ones, are computed once and sent to all tasks. Other words
take their CRC from their bytes.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.batches import add_columns, ship_package
from telemetra.llm.words import FOLDED, hashed_words, text_blocks
from telemetra.operators.rows import materialize
from telemetra.sources.files import table_path

BUCKETS = 10_000
LEAST_WORDS = 20
#: A word is frequent from this share of all words on, so there are at most 100,000; pairs are kept of at most 1,000.
FREQUENT, PAIRED = 1e-5, 1e-3
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: ZEROS[n, k, v]: what n zero bytes make of a CRC whose k-th byte is v.
LONGEST_STEP = 32
_byte = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _byte = np.where(_byte & 1, (_byte >> 1) ^ np.uint32(0xEDB88320), _byte >> 1)
ZEROS = np.zeros((LONGEST_STEP + 1, 4, 256), np.uint32)
ZEROS[0] = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
for _n in range(LONGEST_STEP):
    ZEROS[_n + 1] = _byte[ZEROS[_n] & 255] ^ (ZEROS[_n] >> 8)


def followed(crc: np.ndarray, other: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRCs of texts that are followed by others, from the CRCs of both and the length of the other."""

    def shifted(crc: np.ndarray, step: np.ndarray) -> np.ndarray:
        return (ZEROS[step, 0, crc & 255] ^ ZEROS[step, 1, crc >> 8 & 255]
                ^ ZEROS[step, 2, crc >> 16 & 255] ^ ZEROS[step, 3, crc >> 24])

    crc, done = shifted(crc, np.minimum(length, LONGEST_STEP)), LONGEST_STEP
    while len(more := np.flatnonzero(length > done)):
        crc[more] = shifted(crc[more], np.minimum(length[more] - done, LONGEST_STEP))
        done += LONGEST_STEP
    return crc ^ other


class FrequentWords:
    """CRC states of frequent words and of pairs of the most frequent ones."""

    def __init__(self, words: list[str], paired: int):
        """``words`` in falling order of frequency, of which the first ``paired`` are also kept in pairs."""
        coded = [word.encode() for word in words]
        bounds = np.concatenate([[0], np.cumsum([len(word) for word in coded])]).astype(np.int64)
        hashes = hashed_words(np.frombuffer(b"".join(coded), np.uint8), bounds)[0]
        order = np.argsort(hashes)
        self.hashes, self.rank = hashes[order], order
        self.crc = np.array([zlib.crc32(word) for word in coded], np.uint32)
        length, spaced = np.diff(bounds)[:paired], np.array([zlib.crc32(b" " + w) for w in coded[:paired]], np.uint32)
        one, other = np.repeat(np.arange(paired), paired), np.tile(np.arange(paired), paired)
        self.pairs, self.paired = followed(self.crc[one], spaced[other], length[other] + 1), paired

    def buckets(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The bucket of every run of one, two and three words of the texts, each with the number of its text."""
        hashes, starts, before = hashed_words(data, bounds)
        if not len(hashes):
            return
        letters = FOLDED[data]
        inside = np.cumsum(letters != 0)
        length = np.diff(np.append(inside[starts], inside[-1] + 1))
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(before))
        unique, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        rank = np.full(len(unique), len(self.crc))
        if len(self.hashes):
            near = np.minimum(np.searchsorted(self.hashes, unique), len(self.hashes) - 1)
            rank = np.where(self.hashes[near] == unique, self.rank[near], rank)
        crc = np.zeros(len(unique), np.uint32)
        known = rank < len(self.crc)
        crc[known] = self.crc[rank[known]]
        spelled = letters.tobytes()
        rare = np.flatnonzero(~known)
        crc[rare] = [zlib.crc32(spelled[a : a + n]) for a, n in zip(starts[first[rare]], length[first[rare]])]
        space = np.full(len(unique), zlib.crc32(b" "), np.uint32)
        spaced = followed(space, crc, length[first])[word]
        crc, rank, length = crc[word], rank[word], length + 1
        yield crc % BUCKETS, text
        together = np.flatnonzero(text[1:] == text[:-1])
        one, other = rank[together], rank[together + 1]
        frequent = (one < self.paired) & (other < self.paired)
        pair = np.zeros(len(together), np.uint32)
        pair[frequent] = self.pairs[one[frequent] * self.paired + other[frequent]]
        rare = together[~frequent]
        pair[~frequent] = followed(crc[rare], spaced[rare + 1], length[rare + 1])
        yield pair % BUCKETS, text[together]
        longer = np.flatnonzero(np.diff(together) == 1)
        third = together[longer] + 2
        yield followed(pair[longer], spaced[third], length[third]) % BUCKETS, text[third]


def frequent_words(documents: DataFrame, text: str) -> FrequentWords:
    """States of the words that make up most of the texts, from the counts of all words."""
    folded = F.translate(F.col(text), CAPITALS, SMALL)
    words = documents.select(F.explode(F.split(folded, NOT_WORD)).alias("word")).where("word != ''")
    counts = materialize(words.groupBy("word").count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = counts.where(F.col("count") >= FREQUENT * total).collect()
    frequent.sort(key=lambda row: (-row["count"], row["word"]))
    return FrequentWords([row["word"] for row in frequent], sum(row["count"] >= PAIRED * total for row in frequent))


def bucket_totals(texts: DataFrame, text: str, frequent: FrequentWords) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, data, bounds in text_blocks(batch.column(0)):
                for buckets, _ in frequent.buckets(data, bounds):
                    totals += np.bincount(buckets, minlength=BUCKETS)
        yield pa.record_batch({"bucket": np.arange(BUCKETS), "n": totals})

    parts = texts.select(text).mapInArrow(count, "bucket long, n long")
    totals = np.zeros(BUCKETS, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def in_order(table: DataFrame, *order) -> DataFrame:
    """``table`` with ``place``, each row's number (from 1) in the given order.

    Rows are sorted in ranges; only the ranges' sizes are summed in one task.
    """
    ranged = materialize(table.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_range", F.shiftright("_at", 33))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    before = ranged.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return ranged.join(F.broadcast(before), "_range").select(*table.columns, place.alias("place"))


def draw_like(documents: DataFrame, target: DataFrame, percent: int = 5, key: str = "doc_id", text: str = "text",
              target_text: str = "text", least_words: int = LEAST_WORDS, seed: int = 42) -> DataFrame:
    """The weight of every document and the ``rank`` of those drawn to resemble ``target``.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are drawn, by
    falling score; the less key wins a tie. Returns doc_id (the key), n_words, n_features,
    weight, score and rank, which is null for a document that is not drawn. A text is read
    whole, however long. A null or empty one has no features, weighs 0 and is not drawn unless
    ``least_words`` is 0. Repeated rows are weighed and drawn each on their own. An empty table
    gives an empty one, and an empty target draws as if it held every bucket equally. No other columns are
    read or returned, so their names don't matter.
    """
    frequent = frequent_words(documents, text)
    own, wanted = bucket_totals(documents, text, frequent), bucket_totals(target, target_text, frequent)
    gains = np.array([math.floor(1000 * math.log((t + 1) * (own.sum() + BUCKETS) / ((s + 1) * (wanted.sum() + BUCKETS))))
                      for s, t in zip(own.astype(float), wanted.astype(float))])

    def weigh(batch: pa.RecordBatch) -> list[pa.Array]:
        words, features, weight = np.zeros((3, batch.num_rows), np.int64)
        for row, data, bounds in text_blocks(batch.column("_text")):
            rows = slice(row, row + len(bounds) - 1)
            for size, (buckets, owner) in enumerate(frequent.buckets(data, bounds)):
                count = np.bincount(owner, minlength=len(bounds) - 1)
                words[rows] += count * (size == 0)
                features[rows] += count
                weight[rows] += np.bincount(owner, gains[buckets], len(bounds) - 1).astype(np.int64)
        return [pa.array(column) for column in (words, features, weight)]

    weighed = add_columns(documents.select(F.col(key).alias("doc_id"), F.col(text).alias("_text")),
                          "n_words long, n_features long, weight long", weigh).drop("_text")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise))
    able = F.col("n_words") >= least_words
    drawn = percent * scored.where(able).count() // 100
    placed = in_order(scored.withColumn("_able", able), F.desc("_able"), F.desc("score"), "doc_id")
    return placed.select(*scored.columns, F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def documents_like_benchmark(spark, tables_dir: str) -> DataFrame:
    """How much every document resembles the benchmark texts, and the rank of the twentieth drawn by it."""
    documents, benchmark = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    return draw_like(documents, benchmark).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
