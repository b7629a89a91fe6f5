"""JSON objects with names repeated at the top, inside a member, or both (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from telemetra.functions import payloads
from telemetra.operators.bridge import records_from_landing
from telemetra.operators.telemetry import decode_records, typed_telemetry
from telemetra.operators.traffic import envelope_topic_conflicts

LARGE = "123456789012345678901234567890123456789012"
RECORDS = {
    '{"topic":{"a":1,"a":2},"data1":5}': (None, 5, None),
    '{"data1":{"a":1,"a":2}}': (None, None, "bad_field"),
    '{"x":{"b":[{"c":1,"c":2}]},"topic":"q/\\u00e9","data1":"7"}': ("q/é", 7, None),
    '{"x":{"b":1,"b":2},"data1":5.9,"data2":null}': (None, 5, None),
    '{"x":{"b":1,"b":2},"data1":1,"data1":2}': (None, None, "repeated_member"),
    '{"x":{"b":1,"b":2},"data1":true}': (None, None, "bad_field"),
    '{"x":{"b":1,"b":2},"data1":1': (None, None, "not_json"),
}
PAYLOADS = [
    '{"x":1,"x":' + LARGE + ',"y":"5","z":5}', '{"x":1,"x":"2","m":{"a":1,"a":2},"n":2.5,"s":"{x","t":"true","e":null}',
    '{"topic":1,"topic":{"a":1,"a":2},"b":"\\"q\\" \\n"}', '{"a b\\"":1,"a b\\"":[true,"x"]}', '{"x":[1,2],"x":[]}',
]


def landed(spark, payloads_):
    rows = [(n, "data/a/b/c", text.encode(), dt.datetime(2025, 6, 2)) for n, text in enumerate(payloads_)]
    return spark.createDataFrame(rows, "landing_seq long, topic string, payload binary, arrived_at timestamp")


def test_records_are_typed_by_their_members_alone(spark):
    rows = [("k_data", 0, n, text.encode(), dt.datetime(2025, 6, 2)) for n, text in enumerate(RECORDS)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary, timestamp timestamp")
    got = {row.offset: (row.topic, row.data1, row.bad_reason) for row in decode_records(records).collect()}
    assert got == dict(enumerate(RECORDS.values()))


@pytest.mark.parametrize("text", PAYLOADS)
def test_envelopes_keep_every_last_value(spark, text):
    row = landed(spark, [text]).select(payloads.envelope("payload", F.col("topic")).alias("e")).first()
    assert json.loads(row.e) == {"topic": "data/a/b/c", **json.loads(text)}
    names = [name for name, _ in json.loads(row.e, object_pairs_hook=list)]
    assert len(names) == len(set(names))


def test_topics_that_disagree_are_found(spark):
    texts = ['{"topic":"data/a/b/c","m":{"a":1,"a":2}}', '{"topic":"data/x","m":{"a":1,"a":2}}', '{"topic":null}',
             '{"topic":"data/a/b/c","topic":{"a": 1,"a":2}}', '{"topics":1}', '{"topic":7} 7']
    got = {row.landing_seq: row.payload_topic for row in envelope_topic_conflicts(landed(spark, texts)).collect()}
    assert got == {1: "data/x", 2: "null", 3: '{"a":1,"a":2}'}


def test_landed_messages_with_repeats_inside_and_at_the_top_are_typed(spark):
    messages = landed(spark, ['{"data1":1,"data1":3,"m":{"a":1,"a":2}}', '{"data1":1,"data1":4}'])
    rows = typed_telemetry(records_from_landing(messages, "k_data")).collect()
    assert sorted((row.topic, row.data1) for row in rows) == [("data/a/b/c", 3), ("data/a/b/c", 4)]
