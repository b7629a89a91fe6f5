"""Near-duplicate documents by DartMinHash.

Documents are sets of five-word shingles. Every shingle throws darts, by hash, into
regions as large as its weight; a dart has a coordinate of the signature and a rank,
and each coordinate keeps its earliest dart. About as many darts are thrown for a
short document as for a long one, and two documents agree in a coordinate with a
probability equal to their (weighted) Jaccard similarity.

Bands of coordinates put similar documents into common buckets. Copies go in once. In
every bucket the document that shares buckets with most others is compared with the
rest, on all shingles. Documents of buckets that then still hold several classes go into
new, finer buckets by their rarest shingles: variants of one text that each have many
shingles of their own can't be similar, and don't meet there. In these buckets more and
more documents are compared with those of other classes, until all that could be linked is.
So a group of copies or variants of any size takes few comparisons for each document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.batches import add_columns, numbered
from telemetra.llm.words import hashed_words, mix, powers, text_blocks
from telemetra.operators.rows import materialize
from telemetra.session import new_work_dir
from telemetra.sources.files import table_path

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Two documents of similarity 0.8 share a bucket with a probability of 0.999.
BANDS, BAND_COORDINATES = 24, 6
#: Each round compares so many times as many documents of a finer bucket with the rest as the round before.
HUBS_GROWTH = 64
#: Texts with a shingle that more than so many have meet by size class; sizes in one class differ by less than this factor.
FEW_TEXTS, SIZE_STEP = 64, 1.02
SHINGLE_BASE = 0xC2B2AE3D27D4EB4F
STEP, DART_STEP, REGION_STEP = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB))
#: A region of area 1 holds a Poisson number of darts: 64-bit bounds of the chances of at most 0, 1, .. darts.
DART_CHANCES = np.array([int(2.0**64 * sum(np.exp(-1) / f for f in (1, 1, 2, 6, 24, 120, 720, 5040)[: n + 1]))
                         for n in range(8)], np.uint64)


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words and each one's text; a shorter text is one run."""
    words, _, before = hashed_words(data, bounds)
    count = np.diff(before)
    made = np.where(count > 0, np.maximum(count - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(count)), made)
    start = np.arange(len(text)) + (before[:-1] - np.cumsum(made) + made)[text]
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(SHINGLE_BASE, len(words)), out=total[1:])
    back = powers(pow(SHINGLE_BASE, -1, 1 << 64), len(words))
    return mix((total[np.minimum(start + SHINGLE_WORDS, before[1:][text])] - total[start]) * back[start]), text


def dart_signatures(elements: np.ndarray, owner: np.ndarray, owners: int, size: int,
                    weights: np.ndarray | None = None) -> np.ndarray:
    """For each owner of hashed elements the earliest dart of every coordinate.

    Without ``weights`` each distinct element weighs 1; with them each row counts by its
    own, which must be above 0. An owner without elements has the largest value everywhere.
    """
    part = np.ones(len(elements)) if weights is None else weights
    if weights is not None:  # a heavy element has a region for each whole unit of weight and one for the rest
        units = np.ceil(weights).astype(np.int64)
        unit = np.arange(units.sum()) - np.repeat(np.cumsum(units) - units, units)
        elements = mix(np.repeat(elements, units) + unit.astype(np.uint64) * REGION_STEP)
        owner, part = np.repeat(owner, units), np.minimum(np.repeat(weights, units) - unit, 1.0)
    first = np.full(owners * size, np.iinfo(np.uint64).max)
    weight = np.bincount(owner, part, owners)
    thrown = np.zeros(owners, np.int64)
    wanted = np.ceil(size * (np.log(size) + 2) / np.maximum(weight, 1e-9)).astype(np.int64)
    wanted[weight == 0] = 0
    while (wanted > thrown).any():  # ranks up to ``wanted``, more where a coordinate is still free
        throws = (wanted - thrown)[owner]
        which = np.repeat(np.arange(len(elements)), throws)
        rank = np.arange(len(which)) - np.repeat(np.cumsum(throws) - throws, throws) + thrown[owner[which]]
        region = mix(elements[which] + rank.astype(np.uint64) * STEP)
        darts = np.searchsorted(DART_CHANCES, region, "right")
        source = np.repeat(np.arange(len(which)), darts)
        number = np.arange(len(source)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(region[source] + (number + 1).astype(np.uint64) * DART_STEP)
        if weights is not None:
            inside = mix(dart) / 2.0**64 < part[which[source]]
            source, dart = source[inside], dart[inside]
        place = owner[which[source]] * size + (dart % np.uint64(size)).astype(np.int64)
        time = (rank[source].astype(np.uint64) << np.uint64(40)) | (dart >> np.uint64(24))
        np.minimum.at(first, place, time)
        free = (first.reshape(owners, size) == np.iinfo(np.uint64).max).any(axis=1) & (weight > 0)
        thrown = np.maximum(thrown, wanted)
        wanted = np.where(free, 2 * thrown, thrown)
    return first.reshape(owners, size)


def band_hashes(signatures: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature."""
    bands = signatures.reshape(len(signatures), BANDS, BAND_COORDINATES)
    hashes = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signatures), 1))
    for coordinate in range(BAND_COORDINATES):
        hashes = mix(hashes * STEP + bands[:, :, coordinate])
    return hashes.view(np.int64)


def signed(texts: pa.Array) -> list[pa.Array]:
    """Each text's band hashes and a hash of its words; null where it has no words."""
    bands, content = [], []
    for _, data, bounds in text_blocks(texts):
        found, text = shingles(data, bounds)
        signature = band_hashes(dart_signatures(found, text, len(bounds) - 1, BANDS * BAND_COORDINATES))
        place = np.arange(len(found)) - np.searchsorted(text, text)
        whole = np.zeros(len(bounds) - 1, np.uint64)
        np.add.at(whole, text, mix(found + place.astype(np.uint64) * STEP))
        empty = np.bincount(text, minlength=len(bounds) - 1) == 0
        bands += [None if none else row for none, row in zip(empty, signature)]
        content += [None if none else row for none, row in zip(empty, whole.view(np.int64).tolist())]
    return [pa.array(bands, pa.list_(pa.int64())), pa.array(content, pa.int64())]


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of each text."""
    sets = []
    for _, data, bounds in text_blocks(texts):
        found, text = shingles(data, bounds)
        sets += [np.unique(part) for part in np.split(found, np.searchsorted(text, np.arange(1, len(bounds) - 1)))]
    return sets


def similarities(batch: pa.RecordBatch) -> list[pa.Array]:
    """The Jaccard similarity of the shingles of two texts in each row."""
    sets = [shingle_sets(batch.column(name)) for name in ("one", "other")]
    shared = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sets)]
    return [pa.array([n / max(len(a) + len(b) - n, 1) for n, a, b in zip(shared, *sets)], pa.float64())]


def connected(links: DataFrame) -> DataFrame:
    """The component (``root``) of every ``node`` that a link (one, other) touches.

    Each round joins every node to one neighbour and contracts the links, so the number
    of rounds grows with the logarithm of the longest chain.
    """
    links = links.select("one", "other")
    roots = links.select(F.explode(F.array("one", "other")).alias("node")).distinct().withColumn("root", F.col("node"))
    while True:
        both = links.union(links.select("other", "one"))
        order = lambda c: F.struct(F.xxhash64(c).alias("order"), F.col(c).alias("node"))
        nearest = both.groupBy("one").agg(F.min(order("other")).alias("_next"))
        moved = materialize(nearest.select("one", F.least(order("one"), "_next")["node"].alias("next")))
        roots = materialize(roots.join(moved, roots.root == moved.one, "left")
                            .select("node", F.coalesce("next", "root").alias("root")))
        links = materialize(links.join(moved, "one").select("other", F.col("next").alias("_one"))
                            .join(moved.withColumnRenamed("one", "other"), "other")
                            .select(F.col("_one").alias("one"), F.col("next").alias("other"))
                            .where("one != other").distinct())
        if links.isEmpty():
            return roots


def common_buckets(entries: DataFrame) -> DataFrame:
    """The rows of buckets with several nodes, and ``shared``: how many a node meets in all of its buckets."""
    sizes = entries.groupBy("bucket").count().where("count > 1")
    met = materialize(entries.join(sizes, "bucket"))
    shared = met.groupBy("node").agg(F.sum("count").alias("shared"))
    return materialize(met.drop("count").join(shared, "node"))


def rare_shingle_buckets(texts: DataFrame, similarity: float) -> DataFrame:
    """Buckets (bucket, node, size, left) in which any two of the ``texts`` with at least ``similarity`` meet.

    Each text's shingles are put in order, the rarest first. Similar texts of a and b shingles
    share at least (a + b) * similarity / (1 + similarity) of them, so both have as many
    ``left`` from their first shared one on. A shingle makes buckets only with those
    size classes for which enough are left.
    """
    own = add_columns(texts, "shingles array<long>", lambda batch: [
        pa.array([found.view(np.int64) for found in shingle_sets(batch.column("text"))], pa.list_(pa.int64()))])
    own = own.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    common = own.join(own.groupBy("shingle").count().where("count > 1"), "shingle")
    ordered = (common.groupBy("node", "size").agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("common"))
               .select("node", "size", F.size("common").alias("all"), F.posexplode("common"))
               .select("node", "size", (F.col("all") - F.col("pos")).alias("left"), "col.*"))
    size_class = lambda size: F.floor(F.log(size) / float(np.log(SIZE_STEP)))
    least, most = F.col("size") * similarity - 1e-6, F.col("left") * (1 + similarity) / similarity - F.col("size") + 1e-6
    few = F.col("count") <= FEW_TEXTS
    met = ordered.where(most >= least).select(
        "node", "size", "left", "shingle", F.when(few, 0).otherwise(size_class(F.col("size"))).alias("own"),
        F.explode(F.when(few, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(size_class(least), size_class(most)))).alias("other"))
    bucket = F.xxhash64("shingle", F.least("own", "other"), F.greatest("own", "other"))
    return met.select(bucket.alias("bucket"), "node", "size", "left")


def unsettled(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows of ``buckets`` that hold more than one class, with each node's class (``root``)."""
    rows = buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = rows.groupBy("bucket").agg(F.min("root").alias("_least"), F.max("root").alias("_most"))
    return materialize(rows.join(mixed.where("_least != _most").select("bucket"), "bucket"))


def linked_classes(buckets: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The class (``root``) of every ``node`` that is similar to another one in a common bucket.

    ``buckets`` has bucket, node and shared (how many others the node meets in all of
    its buckets); ``texts`` has node and text. In each round some documents of a bucket,
    the hubs, are compared with those of other classes that were no hubs there before.
    A bucket is done when the rest of it is one class, so no link can be missing then.
    After the first round, the documents of all other buckets are dealt anew by their rare shingles.
    There, two documents are compared only if enough shingles are left in both.
    """
    spark, folder = buckets.sparkSession, new_work_dir(buckets.sparkSession, "near_duplicates")
    waiting = buckets.withColumns({"root": F.col("node"), "size": F.lit(0), "left": F.lit(0)})
    roots, hubs_each, finer = None, 1, False
    enough = F.least("left", "hub_left") * (1 + similarity) >= (F.col("size") + F.col("hub_size")) * similarity - 1e-6
    while True:
        share = F.pmod(F.xxhash64("node"), F.lit(hubs_each))
        hubs = (waiting.groupBy("bucket", share.alias("_share"))
                .agg(F.max(F.struct("shared", F.xxhash64("node").alias("order"), "node", "root", "size", "left"))
                     .alias("_hub"))
                .select("bucket", F.col("_hub.node").alias("hub"), *[F.col(f"_hub.{name}").alias(f"hub_{name}")
                                                                     for name in ("root", "size", "left")]))
        pairs = waiting.join(hubs, "bucket").where("root != hub_root").where(enough).select("node", "hub").distinct()
        pairs = (pairs.join(texts.withColumnRenamed("text", "one"), "node")
                 .join(texts.select(F.col("node").alias("hub"), F.col("text").alias("other")), "hub"))
        found = f"{folder}/{'finer' if finer else 'first'}_{hubs_each}"
        (add_columns(pairs, "similarity double", similarities).where(F.col("similarity") >= similarity)
         .select(F.col("node").alias("one"), F.col("hub").alias("other")).write.parquet(found))
        if roots is None or not spark.read.parquet(found).isEmpty():
            roots = connected(spark.read.parquet(f"{folder}/*"))  # links of all rounds
        rest = waiting.join(hubs.select("bucket", F.col("hub").alias("node")), ["bucket", "node"], "left_anti")
        waiting = unsettled(rest.drop("root"), roots)
        if finer:
            hubs_each *= HUBS_GROWTH
        elif not waiting.isEmpty():
            left = texts.join(waiting.select("node").distinct(), "node")
            waiting, finer = unsettled(common_buckets(rare_shingle_buckets(left, similarity)), roots), True
        if waiting.isEmpty():
            return roots


def near_duplicate_classes(documents: DataFrame, key: str = "doc_id", text: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` with class_id, the least ``key`` of the near copies that a row belongs to, and ``first``.

    ``first`` is true for one row of each class. Copies of a text are in one class, and so
    are texts linked by a chain of pairs with at least ``similarity``. A text without
    words, null ones included, is a class of its own. ``documents`` must read the same each time,
    as files or a checkpoint do. Columns named class_id or first are replaced, all others kept.
    """
    documents, names, (key, text) = numbered(documents, ["class_id", "first"], key, text)
    documents = documents.withColumn("_row", F.monotonically_increasing_id())
    marks = materialize(add_columns(documents.select(F.col(key).alias("_key"), "_row", text),
                                    "bands array<long>, content long",
                                    lambda batch: signed(batch.column(text))).drop(text))
    worded = marks.where("content is not null")
    unique = worded.groupBy("content").agg(F.min("_row").alias("node"), F.first("bands").alias("bands"))
    buckets = common_buckets(unique.select("node", F.explode("bands").alias("bucket")))
    texts = materialize(documents.join(buckets.select(F.col("node").alias("_row")).distinct(), "_row")
                        .select(F.col("_row").alias("node"), F.col(text).alias("text")))
    roots = linked_classes(buckets, texts, similarity)
    nodes = worded.groupBy("content").agg(F.min("_row").alias("node")).join(roots, "node", "left")
    grouped = marks.join(nodes, "content", "left").select("_key", "_row", F.coalesce("root", "node", "_row").alias("root"))
    grouped = materialize(grouped)
    least = grouped.groupBy("root").agg(F.min(F.struct("_key", "_row")).alias("_least"))
    classes = grouped.join(least, "root").select(
        "_row", F.col("_least._key").alias("class_id"), (F.col("_row") == F.col("_least._row")).alias("first"))
    return documents.join(classes, "_row").drop("_row").toDF(*names, "class_id", "first")


def document_classes(spark, tables_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return near_duplicate_classes(documents).select("doc_id", "class_id", F.col("first").alias("kept"))
