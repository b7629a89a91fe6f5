"""Payload checks on long, nested and repeated JSON, and filters on paths with line breaks."""

from __future__ import annotations

import json

import pytest

from telemetra.functions import payloads, topics
from telemetra.operators.rollup_table import backfill_range

ESCAPES = '\\"' * 500_000
SHAPES = {
    '{"a":{"b":1,"b":2}}': "object", '{"a":"' + ESCAPES + '"}': "object", '{"a":{"b":"' + ESCAPES + '"}}': "object",
    '"' + ESCAPES + '"': "other_json", '[1,{"a":1,"a":2}]': "other_json", " -1.5e3 ": "other_json", "null": "other_json",
    '{"a":[1]} x': "not_json", '{"a":[1]}{"b":[2]}': "not_json", '{"a":[1]},"b":{}': "not_json", "[1]]": "not_json",
    '{"a":[1]}} {"b":{}': "not_json", "1,2": "not_json", "01": "not_json", "": "not_json", "{'a':[1]}": "not_json",
    '{"a":[1}]': "not_json",
}


def test_payload_shapes(spark):
    rows = spark.createDataFrame([(n, text.encode()) for n, text in enumerate(SHAPES)], "n int, payload binary")
    got = {r.n: r.shape for r in rows.select("n", payloads.payload_shape("payload").alias("shape")).collect()}
    wrong = {text[:30]: got[n] for n, (text, shape) in enumerate(SHAPES.items()) if got[n] != shape}
    assert not wrong


def test_envelope_keeps_nested_repeats(spark):
    rows = spark.createDataFrame([(b'{"a":{"b":1,"b":2}}',)], "payload binary")
    from pyspark.sql import functions as F
    value = rows.select(payloads.envelope("payload", F.lit("x/y")).alias("e")).first().e
    assert json.loads(value) == {"topic": "x/y", "a": {"b": 2}}


def test_filter_ends_with_the_path(spark):
    rows = spark.createDataFrame([("a/b",), ("a/b\n",)], "topic string")
    assert [r.topic for r in rows.where(topics.matches_any("topic", ["a/b"])).collect()] == ["a/b"]


@pytest.mark.parametrize("start, end", [("2025-06-02T00:10", "2025-06-02 00:20:00"), ("2025-06-02 00:20:00", "2025-06-02 00:10:00")])
def test_backfill_refuses_bad_bounds(start, end):
    with pytest.raises(ValueError):
        backfill_range(None, None, start, end)
