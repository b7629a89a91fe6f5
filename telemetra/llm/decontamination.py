"""Finding benchmark texts inside documents with suffix arrays.

Documents are cut into shards of a bounded number of words. Each shard sorts its
word suffixes, and every suffix of the benchmark is looked up there by binary
search. What is found is extended to the longest verbatim match, with its place in
both texts. Words that no benchmark text uses cannot be part of a match, so only
runs of known words long enough for a match enter the suffix array.

Words are those of ``telemetra.llm.words``. Null texts have none and match nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.batches import add_columns, numbered
from telemetra.llm.words import hashed_words, text_blocks
from telemetra.sources.files import table_path

WINDOW_WORDS = 13
#: A document goes when at least this share of its words lies in benchmark windows.
CONTAMINATED_SHARE = 0.05
#: Benchmark text searched in one pass over the documents; more text takes more passes.
PASS_BYTES = 16 << 20

MATCHES = "array<struct<item_id:{id},item_word:int,document_word:int,n_words:int>>"


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by the ``depth`` or more words that follow, by prefix doubling."""
    rank, known = words.astype(np.int64), 1
    while True:
        order = np.argsort(rank, kind="stable")
        if known >= depth:
            return order
        ordered = rank[order]
        dense = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
        rank[order] = dense
        following = np.zeros_like(rank)
        following[:-known] = rank[known:]
        rank = rank * (len(rank) + 1) + following
        known *= 2


def narrowed(words: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int,
             wanted: np.ndarray, after: bool) -> np.ndarray:
    """Binary search in each range of the suffix array: where the word at ``depth`` reaches (or passes) ``wanted``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        word = words[order[np.minimum(middle, len(order) - 1)] + depth]
        left = (word <= wanted if after else word < wanted) & open_
        low = np.where(left, middle + 1, low)
        high = np.where(open_ & ~left, middle, high)
    return low


class Benchmark:
    """Benchmark texts as word numbers, with every window that a match must hold."""

    def __init__(self, ids: list, texts: list, window: int):
        hashes, item = [], []
        for row, data, bounds in text_blocks(pa.array(texts, pa.string())):
            found, _, before = hashed_words(data, bounds)
            hashes.append(found)
            item.append(row + np.repeat(np.arange(len(bounds) - 1), np.diff(before)))
        hashes, self.item = np.concatenate(hashes), np.concatenate(item)
        self.ids, self.known = ids, np.unique(hashes)
        numbers = np.searchsorted(self.known, hashes) + 1
        starts = np.flatnonzero(np.diff(self.item, prepend=-1))
        sizes = np.diff(np.append(starts, len(numbers)))
        first = np.repeat(starts, sizes)
        self.word = np.arange(len(numbers)) - first  # each word's place in its text
        length = np.minimum(np.repeat(sizes, sizes), window)
        self.place = np.flatnonzero(self.word + length <= np.repeat(sizes, sizes))
        self.length = length[self.place]
        self.shortest = int(self.length.min()) if len(self.length) else window
        # a 0 after each text ends every match there
        self.at = np.arange(len(numbers)) + np.repeat(np.arange(len(starts)), sizes)
        self.numbers = np.zeros(len(numbers) + len(starts) + window, np.int64)
        self.numbers[self.at] = numbers

    def search(self, hashes: np.ndarray, text: np.ndarray, window: int) -> np.ndarray:
        """Longest matches in a shard: benchmark word, document word in the shard and length.

        ``text`` has the number of the text that each word belongs to.
        """
        if not len(self.place) or not len(hashes):
            return np.zeros((3, 0), np.int64)
        number = np.searchsorted(self.known, hashes)
        number[number == len(self.known)] = 0
        number = np.where(self.known[number] == hashes, number + 1, 0)
        # runs of known words of one text
        edge = np.flatnonzero(np.diff(np.where(number > 0, text + 1, 0), prepend=-1, append=-1))
        run = np.diff(edge)
        kept = (run >= self.shortest) & (number[edge[:-1]] > 0)
        if not kept.any():
            return np.zeros((3, 0), np.int64)
        size = run[kept] + 1
        begin = np.concatenate([[0], np.cumsum(size)])
        inside = np.arange(begin[-1]) - np.repeat(begin[:-1], size)
        source = np.repeat(edge[:-1][kept], size) + inside
        gap = begin[1:] - 1
        words = np.zeros(begin[-1] + window, np.int64)
        words[: begin[-1]] = number[np.minimum(source, len(number) - 1)]
        words[gap] = 0
        order = suffix_array(words[: begin[-1]], window)

        start = self.at[self.place]
        _, one, same = np.unique(np.stack([self.numbers[start + d] * (d < self.length) for d in range(window)]),
                                 axis=1, return_index=True, return_inverse=True)
        low, high = np.zeros(len(one), np.int64), np.full(len(one), len(order))
        for depth in range(window):
            more = np.flatnonzero((low < high) & (self.length[one] > depth))
            wanted = self.numbers[start[one[more]] + depth]
            low[more], high[more] = (narrowed(words, order, low[more], high[more], depth, wanted, after)
                                     for after in (False, True))
        # every place of every window, once for each benchmark text that has it
        same = same.ravel()
        _, own = np.unique(same * (self.item[-1] + 1) + self.item[self.place], return_index=True)
        looked_up = np.zeros(len(self.numbers), bool)
        looked_up[start[own]] = True
        low, count = low[same[own]], (high - low)[same[own]]
        query = np.repeat(start[own], count)
        rank = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        place, length = order[rank], np.repeat(self.length[own], count)
        # a match that goes on from the window before is found from there
        begins = (query == 0) | (place == 0) | ~looked_up[query - 1]
        begins |= (self.numbers[query - 1] != words[place - 1]) | (words[place - 1] == 0)
        query, place, length = query[begins], place[begins], length[begins]
        growing = np.arange(len(query))
        while len(growing):
            following = words[np.minimum(place[growing] + length[growing], len(words) - 1)]
            growing = growing[(following > 0) & (self.numbers[query[growing] + length[growing]] == following)]
            length[growing] += 1
        return np.stack([np.searchsorted(self.at, query), source[place], length])


def find_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, text: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``documents`` with n_words and ``matches``: the longest runs of words shared with a benchmark text.

    A match has at least ``window`` words, or all words of a shorter benchmark text,
    and says where it begins in both texts (words from 0). Input columns of these
    two names are replaced.
    """
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = 1 + size // PASS_BYTES
    kind = MATCHES.format(id=items.schema["id"].dataType.simpleString())
    documents, names, (text,) = numbered(documents, ["n_words", "matches"], text)
    found = documents.withColumn("matches", F.array().cast(kind))
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == n).collect()
        queries = Benchmark([row.id for row in part], [row.text for row in part], window) if part else None

        def compute(batch: pa.RecordBatch, queries=queries) -> list[pa.Array]:
            before = batch.column("matches_before").to_pylist()
            count = np.zeros(len(before), np.int64)
            for row, data, bounds in text_blocks(batch.column(text)):
                hashes, _, ends = hashed_words(data, bounds)
                count[row : row + len(ends) - 1] = np.diff(ends)
                if queries is None:
                    continue
                owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
                for word, place, length in queries.search(hashes, owner, window).T.tolist():
                    own = int(owner[place])
                    before[row + own].append({"item_id": queries.ids[queries.item[word]],
                                              "item_word": int(queries.word[word]),
                                              "document_word": place - int(ends[own]), "n_words": length})
            return [pa.array(count), pa.array(before, batch.schema.field("matches_before").type)]

        found = add_columns(found.withColumnRenamed("matches", "matches_before"), f"n_words long, matches {kind}",
                            compute).drop("matches_before")
    return found.toDF(*names, "n_words", "matches")


def decontaminate(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  share: float = CONTAMINATED_SHARE, **columns: str) -> DataFrame:
    """``documents`` with their matches, n_hit (words inside a match), item_ids and ``contaminated``.

    A document is contaminated when its matches cover at least ``share`` of its words. Columns
    named like the new ones are replaced, all others are kept.
    """
    covered = F.expr("""aggregate(array_sort(transform(matches, m -> struct(m.document_word as begin,
            m.document_word + m.n_words as stop))), struct(0L as total, 0 as stop),
        (sum, m) -> struct(sum.total + greatest(0, m.stop - greatest(m.begin, sum.stop)) as total,
                           greatest(m.stop, sum.stop) as stop), sum -> sum.total)""")
    found = find_matches(documents.drop("n_hit", "item_ids", "contaminated"), benchmark, window, **columns)
    return (found.withColumn("n_hit", covered)
            .withColumn("item_ids", F.expr("array_distinct(transform(matches, m -> m.item_id))"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * F.lit(1 / share) >= F.col("n_words"))))


def contaminated_documents(spark, tables_dir: str) -> DataFrame:
    """For each document, how much of it lies in 13-word windows of benchmark texts, and of which."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = decontaminate(documents, spark.read.parquet(table_path(tables_dir, "benchmark")))
    listed = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(listed, 256).alias("items_sha256"), "contaminated",
                        F.expr("array_max(transform(matches, m -> m.n_words))").alias("longest_match"))
