"""Importance resampling against a plain-Python version."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from telemetra.llm.resampling import BUCKETS, documents_like_benchmark, draw_like
from telemetra.sources.files import table_path

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % BUCKETS
            for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def plain_draw(documents, benchmark, percent, least_words):
    """Key, features, weight, score and rank of each (key, text), by the definition."""
    own, wanted = Counter(), Counter()
    for counter, texts in ((own, [t for _, t in documents]), (wanted, benchmark)):
        for text in texts:
            counter.update(features(text)[0])
    total, other = sum(own.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (total + BUCKETS) / ((own[b] + 1) * (other + BUCKETS))))
            for b in range(BUCKETS)]
    rows, able = [], []
    for key, text in documents:
        found, n_words = features(text)
        weight = sum(gain[b] for b in found)
        chance = (int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        rows.append([key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None])
        if n_words >= least_words:
            able.append(rows[-1])
    able.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows))


def test_draw_equals_definition(spark, table, prose):
    texts = [(n, prose(n, 5 + n % 40)) for n in range(200)]
    texts += [(200, None), (201, ""), (202, "ÄB äb Äb " * 30), (203, "x" * 5000 + " y " + "z" * 33), (204, "a" * 32 + " b")]
    target = [prose(n, 30) for n in range(0, 200, 9)] + [None]
    documents = table(texts).withColumns({"rank": F.lit("r"), "_able": F.lit(1), "weight": F.lit(2)})
    drawn = draw_like(documents, table(enumerate(target)), percent=30, least_words=12)
    got = sorted((r.doc_id, r.n_features, r.weight, r.score, r.rank) for r in drawn.collect())
    assert got == plain_draw(texts, target, 30, 12)


def test_tables_equal_definition(spark, small):
    documents, benchmark = (spark.read.parquet(table_path(small, name)).collect() for name in ("documents", "benchmark"))
    got = sorted((r.doc_id, r.n_features, r.weight, r.score, r.rank) for r in documents_like_benchmark(spark, small).collect())
    assert got == plain_draw([(r.doc_id, r.text) for r in documents], [r.text for r in benchmark], 5, 20)


@pytest.mark.parametrize("kept", ["false", "doc_id is null", "true"])
def test_odd_rows_keep_their_number(table, kept):
    odd = table([(None, "one two three"), (None, "one two three"), (1, None), (1, "a b c")]).where(kept)
    drawn = draw_like(odd, odd.where("false"), percent=50, least_words=3).collect()
    assert len(drawn) == odd.count()
    able = [row for row in drawn if row.n_words >= 3]
    assert sorted(row["rank"] for row in drawn if row["rank"]) == list(range(1, len(able) // 2 + 1))
