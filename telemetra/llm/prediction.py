"""How well texts are predicted: prediction by partial matching (PPM) over bytes.

Every byte is predicted from the five before it. The learning texts are counted in a
trie of contexts: a longer context refines the shorter one that it ends with. A byte
that never followed the longest known context costs an escape to the next shorter one,
where the bytes already ruled out are excluded, and so on down to equal chances. The
trie is a table, one row for a context and the byte after it, so it grows with the
corpus and is nowhere held whole.

Texts are scored in blocks. A block asks for each distinct context and byte, and each
distinct word, once, and gets back its cost or count; so what is exchanged grows with
the blocks' vocabulary and not with their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.batches import ship_package
from telemetra.llm.words import mix, powers, text_blocks
from telemetra.operators.rows import materialize
from telemetra.sources.files import table_path

#: Bytes of context. A context and its next byte fill a positive 64-bit number up to 6.
ORDER = 5
#: Text that is scored at once, and distinct codes that a task counts before it hands them on.
BLOCK_BYTES, COUNTED_CODES = 32 << 20, 2_500_000
ROWS = 100_000
BASE = 0xD6E8FEB86659FD93
SPACE, END = 0x20, 0x0A
#: Capitals as small letters, and all white space as spaces.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[0x41:0x5B] = PLAIN[0x61:0x7B]
PLAIN[0x09:0x0E] = SPACE


class Symbols:
    """Texts as a stream of bytes to predict, and as tokens.

    A text's words are in small letters and joined by one space; a line's end follows
    them, which no word holds. ``grams`` has each byte with its context as one number,
    ``tokens`` each word and end as a negative one, and both say whose they are.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, order: int):
        count, pad = len(bounds) - 1, max(order, 1)  # ends are also the context of the next text
        letters = PLAIN[data]
        visible = letters != SPACE
        kept = visible.copy()  # and the last space before each word but a text's first
        kept[:-1] |= visible[1:]
        edges = bounds[1:-1][(bounds[1:-1] > 0)] - 1
        kept[edges] = visible[edges]
        until = np.concatenate([[0], np.cumsum(kept)])
        size = np.diff(until[bounds])
        first = np.searchsorted(until, until[bounds[:-1]] + 1)[size > 0] - 1
        kept[first] = visible[first]
        size[size > 0] -= ~visible[first]
        stop = np.cumsum(size)
        stream = np.insert(letters[kept], np.repeat(stop, pad), END)
        stream = np.concatenate([np.full(pad, END, np.uint8), stream])
        del letters, visible, kept, until  # each of these is as long as the texts, or eight times

        grams = stream[pad:].astype(np.int64)
        for n in range(1, order + 1):
            grams |= stream[pad - n : len(stream) - n].astype(np.int64) << (8 * n)
        ends = stop + np.arange(count) * pad  # places in ``grams``
        scored = np.ones(len(grams), bool)
        for n in range(1, pad):
            scored[ends + n] = False
        self.grams, self.gram_text = grams[scored], np.repeat(np.arange(count, dtype=np.int32), size + 1)
        del grams, scored

        inside = (stream != SPACE) & (stream != END)
        edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        begin, length = edge[::2], edge[1::2] - edge[::2]
        self.token_text = np.concatenate([np.searchsorted(ends + pad, begin), np.arange(count)])
        begin, length = np.concatenate([begin, ends + pad]), np.concatenate([length, np.ones(count, np.int64)])
        total = np.zeros(len(stream) + 1, np.uint64)
        np.cumsum((stream + np.uint64(1)) * powers(BASE, len(stream)), out=total[1:])
        back = powers(pow(BASE, -1, 1 << 64), len(stream) + 1)
        hashes = mix((total[begin + length] - total[begin]) * back[begin])
        self.tokens = (hashes | np.uint64(1 << 63)).view(np.int64)


def distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order and how often each occurs."""
    return np.unique(codes, return_counts=True)  # with counts, numpy sorts, which is faster than its hashing


def merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, with the sums of their counts."""
    codes, counts = np.concatenate(codes), np.concatenate(counts)
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.diff(codes, prepend=~codes[:1]))
    return codes[first], np.add.reduceat(counts[order], first) if len(first) else counts


class Answers:
    """Values by code: one place for each code's hash, and a sorted list of codes whose place is taken."""

    STEP = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, codes: np.ndarray, values: np.ndarray):
        bits = max(len(codes), 1).bit_length() + 1  # two to four places for each code
        self.shift = np.uint64(64 - bits)
        self.codes, self.values = np.zeros((2, 1 << bits), np.int64)
        self.values = self.values.view(np.float64)
        place = self.place(codes)
        self.codes[place], self.values[place] = codes, values
        rest = np.flatnonzero(self.codes[place] != codes)
        rest = rest[np.argsort(codes[rest])]
        self.other_codes, self.other_values = codes[rest], values[rest]

    def place(self, codes: np.ndarray) -> np.ndarray:
        return (codes.view(np.uint64) * self.STEP) >> self.shift

    def __getitem__(self, codes: np.ndarray) -> np.ndarray:
        place = self.place(codes)
        values, rest = self.values[place], np.flatnonzero(self.codes[place] != codes)
        if len(rest):
            place = np.searchsorted(self.other_codes, codes[rest])
            if not len(self.other_codes) or (self.other_codes[np.minimum(place, len(self.other_codes) - 1)] != codes[rest]).any():
                raise RuntimeError("the documents changed while they were scored")
            values[rest] = self.other_values[place]
        return values


def counted(texts: DataFrame, order: int) -> DataFrame:
    """Every code of the texts with ``n``, how often it occurs where ``learn`` is true."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in batches:
            learn = np.array(batch.column("learn").to_pylist(), bool)
            for row, data, bounds in text_blocks(batch.column("text")):
                symbols = Symbols(data, bounds, order)
                for own, text in ((symbols.grams, symbols.gram_text), (symbols.tokens, symbols.token_text)):
                    learnt = learn[row + text]
                    found, other = distinct(own[learnt]), distinct(own[~learnt])[0]
                    codes += [found[0], other]
                    counts += [found[1], np.zeros(len(other), np.int64)]
                del symbols
                if sum(map(len, codes)) > COUNTED_CODES:
                    codes, counts = ([part] for part in merged(codes, counts))
                    if len(codes[0]) > 0.7 * COUNTED_CODES:
                        yield from slices(code=codes.pop(), n=counts.pop())
                        codes, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        codes, counts = merged(codes, counts)
        yield from slices(code=codes, n=counts)

    return texts.select("learn", "text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def slices(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Arrow batches of a bounded number of rows."""
    for start in range(0, len(next(iter(columns.values()))), ROWS):
        yield pa.record_batch({name: column[start : start + ROWS] for name, column in columns.items()})


def gram_costs(grams: DataFrame, order: int = ORDER) -> DataFrame:
    """The log10 probability ``value`` of the last byte of every ``code`` after the bytes before it.

    ``n`` says how often a code occurred in what is learnt from; codes with 0 are predicted as well.
    Of all that followed a context, a byte seen n times has (2n - 1) / 2N and a byte never seen the
    number of distinct ones / 2N, without what a longer context has excluded.
    """
    known = [grams.where("n > 0").groupBy(F.col("code").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("code"))
             .agg(F.sum("n").alias("n")) for k in range(order + 1)]
    known = [materialize(level) for level in known]
    open_, parts = grams.select("code", F.lit(0.0).alias("value"), F.lit(0).cast("long").alias("out_n"),
                                F.lit(0).cast("long").alias("out_kinds")), []
    for k in range(order, -1, -1):
        level, context = known[k], F.shiftright("code", 8).alias("context")
        if k:  # what a context excludes from the shorter one it ends with
            shorter = known[k - 1].select(F.col("code").alias("short"), F.col("n").alias("short_n"))
            level = level.withColumn("short", F.col("code").bitwiseAND((1 << 8 * k) - 1)).join(shorter, "short")
        else:
            level = level.withColumn("short_n", F.lit(0))
        contexts = level.groupBy(context).agg(F.sum("n").alias("all_n"), F.count("*").alias("kinds"),
                                              F.sum("short_n").alias("next_out"))
        key = F.col("code").bitwiseAND((1 << 8 * (k + 1)) - 1)
        step = (open_.withColumn("key", key).withColumn("context", F.shiftright("key", 8)).join(contexts, "context", "left")
                .join(known[k].select(F.col("code").alias("key"), "n"), "key", "left"))
        rest, kinds = F.col("all_n") - F.col("out_n"), F.col("kinds") - F.col("out_kinds")
        chance = F.when(F.col("n").isNotNull(), (2 * F.col("n") - 1) / (2 * rest)).when(kinds > 0, kinds / (2 * rest))
        step = materialize(step.select(
            "code", (F.col("value") + F.coalesce(F.log10(chance), F.lit(0.0))).alias("value"),
            F.coalesce("next_out", F.lit(0)).alias("out_n"), F.coalesce("kinds", F.lit(0)).alias("out_kinds"),
            F.col("n").isNotNull().alias("found")))
        parts.append(step.where("found").select("code", "value"))
        open_ = step.where("not found").drop("found")
    parts.append(open_.select("code", F.col("value") - F.log10(256 - F.col("out_kinds"))))
    costs = parts[0]
    for part in parts[1:]:
        costs = costs.union(part)
    return costs


def score_texts(documents: DataFrame, learn: Column, key: str = "doc_id", text: str = "text",
                order: int = ORDER) -> DataFrame:
    """Every text's log10 probability (``score``) under a model of those for which ``learn`` is true.

    Returns doc_id (the key), learnt, n_tokens (words and the text's end), n_known (those that
    occur in what is learnt from), train_tokens and train_kinds (tokens learnt from, and distinct ones),
    token_counts_score (log10 probability from the tokens' smoothed counts alone) and score. A null or empty text
    is its end alone; texts are read whole, however long. Repeated rows are learnt from and
    scored each time; a null ``learn`` is false. An empty table gives an empty one. No other
    columns are read or returned, so their names don't matter.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col(key).alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                             F.col(text).alias("text"))
    counts = materialize(counted(texts, order))
    learnt = counts.where("code < 0 and n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    answers = gram_costs(counts.where("code >= 0"), order).union(counts.where("code < 0").select("code", F.col("n").cast("double")))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text", F.monotonically_increasing_id()),
                                              F.lit(1 + size // BLOCK_BYTES)))
    train_tokens, train_kinds = learnt

    def ask(block: pa.Table) -> pa.Table:
        codes = [np.zeros(0, np.int64)]
        for batch in block.select(["text"]).to_batches():
            for _, data, bounds in text_blocks(batch.column(0)):
                symbols = Symbols(data, bounds, order)
                codes += [distinct(symbols.grams)[0], distinct(symbols.tokens)[0]]
                if len(codes) > 8:
                    codes = [distinct(np.concatenate(codes))[0]]
        codes = distinct(np.concatenate(codes))[0]
        return pa.table({"block": np.full(len(codes), block["block"][0].as_py()), "code": codes})

    def answer(block: pa.Table, answers: pa.Table) -> pa.Table:
        found, results = Answers(*(answers[name].to_numpy() for name in ("code", "value"))), []
        for batch in block.to_batches():
            tokens, known, simple, score = np.zeros((4, batch.num_rows))
            for row, data, bounds in text_blocks(batch.column("text")):
                symbols, count = Symbols(data, bounds, order), len(bounds) - 1
                rows, seen = slice(row, row + count), found[symbols.tokens]
                tokens[rows] = np.bincount(symbols.token_text, minlength=count)
                known[rows] = np.bincount(symbols.token_text, seen > 0, count)
                chance = np.log10((seen + 0.5) / (train_tokens + 0.5 * (train_kinds + 1)))
                simple[rows] = np.bincount(symbols.token_text, chance, count)
                score[rows] = np.bincount(symbols.gram_text, found[symbols.grams], count)
            results.append(pa.record_batch({
                "doc_id": batch.column("doc_id"), "learnt": batch.column("learn"), "n_tokens": tokens.astype(np.int64),
                "n_known": known.astype(np.int64), "token_counts_score": simple, "score": score}))
        return pa.Table.from_batches(results)

    kind = texts.schema["doc_id"].dataType.simpleString()
    asked = blocks.groupBy("block").applyInArrow(ask, "block long, code long")
    answered = asked.join(answers, "code")
    scored = blocks.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(
        answer, f"doc_id {kind}, learnt boolean, n_tokens long, n_known long, token_counts_score double, score double")
    return scored.withColumns({"train_tokens": F.lit(train_tokens), "train_kinds": F.lit(train_kinds)})


def document_probabilities(spark, tables_dir: str) -> DataFrame:
    """Every document's probability, learnt from four in five of them, chosen by a hash of their ids."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    scored = score_texts(documents, F.crc32(F.col("doc_id").cast("string")) % 5 != 1)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         F.col("token_counts_score").alias("base_score"), "score")
