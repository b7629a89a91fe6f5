"""Removing passages that an earlier document already has, by comparing documents pairwise.

Of all windows of so many neighbouring words, those with the least hash among their
neighbours are a text's anchors. They depend on the words around them alone, so a
passage has the same anchors wherever it stands. Each anchor leads to the first
document that has it, and a document is compared, window by window, with every such
document: whatever both have, in any order and however often, is deleted from the
later one, to the word. The first document to have a passage never loses it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.batches import add_columns, numbered
from telemetra.llm.words import BLOCK_BYTES, hashed_words, mix, powers, text_blocks
from telemetra.operators.rows import materialize
from telemetra.sources.files import table_path

#: Common passages of fewer words stay.
BLOCK_WORDS = 25
#: Of so many neighbouring windows at least one is an anchor, so passages with as many windows are always found.
NEIGHBOURS = 13
WINDOW_BASE = 0xD6E8FEB86659FD93
SPANS = [(name, pa.int32()) for name in ("first", "last", "start", "stop")]
CUTS = [(name, pa.int32()) for name in ("start", "stop", "words")]


def window_hashes(words: np.ndarray, before: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every ``size`` neighbouring words, the text each begins in, and how many words follow it there."""
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(WINDOW_BASE, len(words)), out=total[1:])
    sums = total[size:] - total[:-size]
    text = np.repeat(np.arange(len(before) - 1), np.diff(before))[: len(sums)]
    hashes = mix(sums * powers(pow(WINDOW_BASE, -1, 1 << 64), len(words))[: len(sums)])
    return hashes, text, before[text + 1] - np.arange(len(sums)) - size


def anchors(texts: pa.Array, block_words: int) -> pa.Array:
    """For each text the least hash of every ``NEIGHBOURS`` windows in a row, each once where it stays the least.

    A text with fewer windows has all of them as anchors.
    """
    chosen, counts = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for _, data, bounds in text_blocks(texts):
        words, _, before = hashed_words(data, bounds)
        hashes, text, after = window_hashes(words, before, block_words)
        least, width = hashes, 1
        while width < NEIGHBOURS:
            step = min(width, NEIGHBOURS - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        new = np.zeros(len(hashes), bool)
        new[: len(least)] = after[: len(least)] >= NEIGHBOURS - 1
        hashes = np.where(new, np.append(least, hashes[len(least) :]), hashes)
        new[1:] &= (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        new |= (after >= 0) & (np.diff(before)[text] < block_words + NEIGHBOURS - 1)
        chosen.append(hashes[new].view(np.int64))
        counts.append(np.bincount(text[new], minlength=len(bounds) - 1))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(chosen)))


def common_spans(texts: list[bytes], block_words: int) -> list[list[dict[str, int]]]:
    """For texts in pairs, a later and an earlier one, the spans of each later text that stand in the earlier one too.

    A span has its first and last word and byte, both last ones exclusive, and at least ``block_words`` words.
    """
    bounds = np.cumsum([0, *map(len, texts)])
    words, at, before = hashed_words(np.frombuffer(b"".join(texts), np.uint8), bounds)
    hashes, text, after = window_hashes(words, before, block_words)
    place = np.flatnonzero(after >= 0)
    keys = hashes[place] ^ mix(text[place].astype(np.uint64) // np.uint64(2) + np.uint64(1))  # pairs stay apart
    later = text[place] % 2 == 0
    common = place[later][np.isin(keys[later], keys[~later])]
    steps = np.zeros(len(words) + 1, np.int64)
    steps[common] += 1
    steps[common + block_words] -= 1
    edges = np.diff(np.concatenate([[0], np.cumsum(steps) > 0]).astype(np.int8))
    spans: list[list[dict[str, int]]] = [[] for _ in range(len(texts) // 2)]
    for first, last in zip(np.flatnonzero(edges > 0).tolist(), np.flatnonzero(edges < 0).tolist()):
        own = int(text[first])
        spans[own // 2].append({
            "first": first - int(before[own]), "last": last - int(before[own]),
            "start": int(at[first] - bounds[own]) if first > before[own] else 0,
            "stop": int((at[last] if last < before[own + 1] else bounds[own + 1]) - bounds[own])})
    return spans


def compare(batch: pa.RecordBatch, block_words: int) -> list[pa.Array]:
    """For each pair of compressed texts the spans to delete from the later one."""
    unpack, spans, texts, size = zstandard.ZstdDecompressor().decompress, [], [], 0
    for later, earlier in zip(batch.column("_packed"), batch.column("_earlier")):
        texts += [unpack(later.as_py()), unpack(earlier.as_py())]
        size += len(texts[-2]) + len(texts[-1])
        if size >= BLOCK_BYTES:
            spans += common_spans(texts, block_words)
            texts, size = [], 0
    return [pa.array(spans + common_spans(texts, block_words), pa.list_(pa.struct(SPANS)))]


def compressed(texts: pa.Array) -> pa.Array:
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([None if text is None else pack(text) for text in texts.cast(pa.binary()).to_pylist()], pa.binary())


def remaining(batch: pa.RecordBatch) -> list[pa.Array]:
    """Each compressed text of a batch without its spans, and the cuts that were made; spans that meet are one cut."""
    unpack, texts, cuts = zstandard.ZstdDecompressor().decompress, [], []
    for packed, spans in zip(batch.column("_packed").to_pylist(), batch.column("_spans").to_pylist()):
        text, merged = None if packed is None else unpack(packed), []
        for span in sorted(spans or [], key=lambda span: span["first"]):
            if merged and span["first"] <= merged[-1]["last"]:
                merged[-1] = max(merged[-1], span | {"first": merged[-1]["first"], "start": merged[-1]["start"]},
                                 key=lambda either: either["last"])
            else:
                merged.append(span)
        if merged:
            edges = [0, *(edge for span in merged for edge in (span["start"], span["stop"])), len(text)]
            text = b"".join(text[start:stop] for start, stop in zip(edges[::2], edges[1::2]))
        texts.append(text)
        cuts.append([{"start": s["start"], "stop": s["stop"], "words": s["last"] - s["first"]} for s in merged])
    return [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(cuts, pa.list_(pa.struct(CUTS)))]


def remove_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text",
                             block_words: int = BLOCK_WORDS) -> DataFrame:
    """``documents`` without the passages that a document with a smaller ``key`` has, plus ``cuts``.

    ``cuts`` lists what was deleted: first and last byte (exclusive) in the text and
    the number of words. Rows with equal keys count as later in the order read. A text that
    is an earlier one's copy becomes empty; null texts stay null. ``documents`` must read the same each
    time, as files or a checkpoint do. A column named cuts is replaced, all others are kept.
    """
    documents, names, (key, text) = numbered(documents, ["cuts"], key, text)
    documents = documents.withColumn("_row", F.monotonically_increasing_id())
    places = add_columns(documents.select(F.col(key).alias("_key"), "_row", text), "anchors array<long>",
                         lambda batch: [anchors(batch.column(text), block_words)])
    places = places.select("_key", "_row", F.explode("anchors").alias("anchor"))
    owners = (places.groupBy("anchor").agg(F.min(F.struct("_key", "_row"))["_row"].alias("_owner"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    links = materialize(places.select("_row", "anchor").join(owners, "anchor").where("_row != _owner")
                        .select("_row", "_owner").distinct())
    # texts travel compressed, and only those with an anchor in common are compared
    packed = add_columns(documents, "_packed binary", lambda batch: [compressed(batch.column(text))]).drop(text)
    linked = links.select(F.explode(F.array("_row", "_owner")).alias("_row")).distinct()
    texts = materialize(packed.select("_row", "_packed").join(linked, "_row"))
    earlier = texts.select(F.col("_row").alias("_owner"), F.col("_packed").alias("_earlier"))
    pairs = links.join(texts, "_row").join(earlier, "_owner").drop("_owner")
    spans = add_columns(pairs, "_spans array<struct<first:int,last:int,start:int,stop:int>>",
                        lambda batch: compare(batch, block_words)).select("_row", "_spans")
    spans = spans.groupBy("_row").agg(F.flatten(F.collect_list("_spans")).alias("_spans"))
    return add_columns(packed.join(spans, "_row", "left"),
                       f"`{text}` string, cuts array<struct<start:int,stop:int,words:int>>", remaining).select(
        *[c for c in documents.columns if c != "_row"], "cuts").toDF(*names, "cuts")


def documents_without_repeats(spark, tables_dir: str) -> DataFrame:
    """Every document's text without the passages of earlier documents, and how many words went."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        "doc_id", "text", F.expr("aggregate(cuts, 0L, (sum, cut) -> sum + cut.words)").alias("removed_words"))
