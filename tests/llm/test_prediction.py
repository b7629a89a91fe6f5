"""Prediction by partial matching against a plain-Python version, and on held-out texts."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from telemetra.llm.prediction import document_probabilities, score_texts
from telemetra.sources.files import table_path

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [*WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")), "\n"]


def stream(text, order):
    return b"\n" * order + " ".join(tokens(text)[:-1]).encode() + b"\n"


def plain_score(text, follows, order):
    """log10 probability by walking down the contexts of each byte."""
    data, total = stream(text, order), 0.0
    for place in range(order, len(data)):
        excluded = set()
        for size in range(order, -1, -1):
            counts = {b: n for b, n in follows[data[place - size : place]].items() if b not in excluded}
            everything = sum(counts.values())
            if data[place] in counts:
                total += math.log10((2 * counts[data[place]] - 1) / (2 * everything))
                break
            if counts:
                total += math.log10(len(counts) / (2 * everything))
            excluded |= set(counts)
        else:
            total -= math.log10(256 - len(excluded))
    return total


@pytest.mark.parametrize("order", [2, 5])
def test_scores_equal_plain_version(table, prose, order):
    texts = [(n, prose(n % 17, 5 + n % 30).replace("a", "A")) for n in range(40)]
    texts += [(100, None), (101, ""), (102, " \n "), (103, "é\x00\x1c ü"), (104, "zz " * 500), (105, prose(1, 9)), (105, prose(1, 9))]
    follows, known = defaultdict(Counter), Counter()
    for key, text in texts:
        if key % 3:
            data = stream(text, order)
            known.update(tokens(text))
            for place in range(order, len(data)):
                for size in range(order + 1):
                    follows[data[place - size : place]][data[place]] += 1
    documents = table(texts).withColumns({"score": F.lit("s"), "block": F.lit(1), "code": F.lit(2), "learn": F.lit(3)})
    rows = score_texts(documents, F.col("doc_id") % 3 != 0, order=order).collect()
    assert sorted(row.doc_id for row in rows) == [key for key, _ in texts]
    for row in rows:
        own = tokens(dict(texts)[row.doc_id])
        simple = sum(math.log10((known[t] + 0.5) / (known.total() + 0.5 * (len(known) + 1))) for t in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in known for t in own), known.total())
        assert row.token_counts_score == pytest.approx(simple)
        assert row.score == pytest.approx(plain_score(dict(texts)[row.doc_id], follows, order))


def test_longer_contexts_predict_held_out_documents_better(spark, medium):
    documents = spark.read.parquet(table_path(medium, "documents"))
    learn = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    totals = [score_texts(documents, learn, order=order).where("not learnt").agg(F.sum("score")).first()[0]
              for order in (0, 2, 4)]
    assert totals[2] > 0.9 * totals[1] > 0.8 * totals[0]
    own = document_probabilities(spark, medium).where("held_out").agg(F.sum("score"), F.expr("avg(n_known / n_tokens)")).first()
    assert own[0] > totals[2] and own[1] > 0.5


def test_nothing_to_learn_from(table):
    odd = table([(1, "ab"), (None, None)])
    rows = {row.doc_id: row.score for row in score_texts(odd, F.lit(None).cast("boolean")).collect()}
    assert rows == pytest.approx({1: -3 * math.log10(256), None: -math.log10(256)})
    assert score_texts(odd.where("false"), F.lit(True)).count() == 0
