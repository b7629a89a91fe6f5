"""The bridge and landed-traffic jobs against plain-Python versions."""

from __future__ import annotations

import json
from collections import Counter

import brute
import pytest
from compare import rows_of

from telemetra.functions import topics as TP
from telemetra.plans import bridge, devices, records

TABLES = ["medium", "odd"]


def _canon(value):
    return None if value is None else json.dumps(value, sort_keys=True)


def _canon_text(text):
    return None if text is None else _canon(json.loads(text))


@pytest.mark.parametrize("filters,yes,no", [
    ("data/#", ["data", "data/a/b/c", "data/"], ["database/a", "Data/a"]),
    ("data/+/b/c", ["data/a/b/c", "data//b/c"], ["data/a/b/c/d", "data/a/b"]),
    ("data/#, data/a", ["data/a"], ["alarm/a"]),
    ("#", ["a/b", "", "/"], ["$SYS/uptime"]),
    ("+/+", ["a/b", "/"], ["$SYS/x", "a"]),
    ("a.b/c", ["a.b/c"], ["axb/c"]),
    ("dev-000+, a/#/b, a#", [], ["dev-0001", "a/x/b", "a#"]),
    ("  data/delta/#  ,", ["data/delta"], ["data/deltas"]),
])
def test_filter_golden_cases(spark, filters, yes, no):
    items = TP.split_filter_list(filters)
    df = spark.createDataFrame([(t,) for t in yes + no], "topic string")
    got = {r["topic"]: r["m"] for r in df.select("topic", TP.matches_any("topic", items).alias("m")).collect()}
    assert all(got[t] for t in yes) and not any(got[t] for t in no)


@pytest.mark.parametrize("tables", TABLES)
def test_subscription_filter(spark, request, tables):
    folder = request.getfixturevalue(tables)
    lists = brute.table(folder, "sub_lists")
    want = Counter()
    for m in brute.table(folder, "mqtt_messages"):
        for lst in lists:
            if any(brute.mqtt_match(f, m["topic"]) for f in brute.filter_items(lst["sub_topics"])):
                want[(lst["list_id"], m["landing_seq"], m["topic"])] += 1
    assert rows_of(bridge.subscription_filter(spark, folder)) == want


def _forwarded(folder, list_id=101):
    lst = [x for x in brute.table(folder, "sub_lists") if x["list_id"] == list_id]
    filters = brute.filter_items(lst[0]["sub_topics"]) if lst else []
    for m in brute.table(folder, "mqtt_messages"):
        if any(brute.mqtt_match(f, m["topic"]) for f in filters) and brute.route(m["topic"]) \
                and brute.shape(m["payload"]) == "object":
            yield m


@pytest.mark.parametrize("tables", TABLES)
def test_ingest_bridge(spark, request, tables):
    folder = request.getfixturevalue(tables)
    want = Counter((m["landing_seq"], brute.route(m["topic"]), brute.route(m["topic"]),
                    _canon(brute.envelope(m["payload"], m["topic"]))) for m in _forwarded(folder))
    got = Counter((r[0], r[1], r[2], _canon_text(r[3])) for r in bridge.ingest_bridge(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("tables", TABLES)
def test_envelopes_and_rejects(spark, request, tables):
    folder = request.getfixturevalue(tables)
    landed = brute.table(folder, "mqtt_messages")
    want_env = Counter((m["landing_seq"], m["topic"], _canon(brute.envelope(m["payload"], m["topic"])))
                       for m in landed)
    got_env = Counter((r[0], r[1], _canon_text(r[2])) for r in bridge.envelope_payload(spark, folder).collect())
    assert got_env == want_env
    reasons = {"not_utf8": "not_utf8", "not_json": "not_json", "other_json": "not_object"}
    want_rej = Counter((m["landing_seq"], m["topic"], bytes(m["payload"]), reasons[brute.shape(m["payload"])])
                       for m in landed if brute.route(m["topic"]) and brute.shape(m["payload"]) != "object")
    assert rows_of(bridge.bridge_rejects(spark, folder)) == want_rej


def test_routed_sink_round_trip(spark, odd):
    want = Counter((brute.route(m["topic"]), brute.route(m["topic"]), _canon(brute.envelope(m["payload"], m["topic"])))
                   for m in brute.table(odd, "mqtt_messages")
                   if brute.route(m["topic"]) and brute.shape(m["payload"]) == "object")
    got = Counter((r[0], r[1], _canon_text(r[2])) for r in bridge.kafka_routed_sink(spark, odd).collect())
    assert got == want


@pytest.mark.parametrize("tables", TABLES)
def test_routed_record_counts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    groups = {}
    for m in _forwarded(folder):
        g = groups.setdefault((brute.route(m["topic"]), brute.hour(m["arrived_at"])), [0, set(), 0])
        g[0] += 1
        g[1].add(m["topic"])
        g[2] += len(m["payload"])
    want = Counter((k[0], k[1], v[0], len(v[1]), v[2]) for k, v in groups.items())
    assert rows_of(bridge.routed_record_counts(spark, folder)) == want


@pytest.mark.parametrize("tables", TABLES)
def test_message_mix_and_status_counts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    landed = brute.table(folder, "mqtt_messages")
    mix = {}
    status = {}
    for m in landed:
        first = m["topic"].split("/", 1)[0]
        key = (first, brute.shape(m["payload"]))
        mix[key] = [mix.get(key, [0, 0])[0] + 1, mix.get(key, [0, 0])[1] + len(m["payload"])]
        if first in ("status", "alarm"):
            dev = m["topic"].split("/", 1)[1] if "/" in m["topic"] else ""
            k = (first, dev, brute.hour(m["arrived_at"]))
            s = status.setdefault(k, [0, 0])
            s[0] += 1
            s[1] += brute.shape(m["payload"]) != "object"
    assert rows_of(devices.message_type_mix(spark, folder)) == Counter((*k, *v) for k, v in mix.items())
    assert rows_of(devices.status_alarm_counts(spark, folder)) == Counter((*k, *v) for k, v in status.items())


@pytest.mark.parametrize("tables", TABLES)
def test_envelope_topic_conflicts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    want = Counter()
    for m in brute.table(folder, "mqtt_messages"):
        if brute.route(m["topic"]) and brute.shape(m["payload"]) == "object":
            obj = json.loads(bytes(m["payload"]).decode())
            if "topic" in obj and obj["topic"] != m["topic"] or ("topic" in obj and not isinstance(obj["topic"], str)):
                v = obj["topic"]
                want[(m["landing_seq"], m["topic"],
                      v if isinstance(v, str) else json.dumps(v, separators=(",", ":")))] += 1
    assert rows_of(devices.envelope_topic_conflicts(spark, folder)) == want


@pytest.mark.parametrize("tables", TABLES)
def test_schema_drift_and_reconciliation(spark, request, tables):
    folder = request.getfixturevalue(tables)
    declared = {"topic", *[f"data{i}" for i in range(1, 11)]}
    drift = Counter()
    stored = Counter()
    recs = brute.table(folder, "broker_records")
    for r in recs:
        stored[(r["topic"], brute.hour(r["timestamp"]))] += 1
        if r["topic"].startswith("k_data") and r["value"] is not None and brute.shape(r["value"]) == "object":
            names = {k for k, _ in json.loads(bytes(r["value"]).decode(), object_pairs_hook=lambda p: p)}
            for n in names - declared:
                drift[(r["topic"], n)] += 1
    assert rows_of(records.schema_drift_fields(spark, folder)) == Counter((*k, v) for k, v in drift.items())
    landed = Counter((brute.route(m["topic"]), brute.hour(m["arrived_at"]))
                     for m in brute.table(folder, "mqtt_messages")
                     if brute.route(m["topic"]) and brute.shape(m["payload"]) == "object")
    keys = set(landed) | set(stored)
    want = Counter((k[0], k[1], landed[k], stored[k], stored[k] - landed[k]) for k in keys)
    assert rows_of(records.bridge_broker_reconciliation(spark, folder)) == want


ENVELOPES = [  # made-up payloads and the envelope each must give
    ("a/b/c/d", b'{"data1":1}', {"topic": "a/b/c/d", "data1": 1}),
    ("a/b/c", b'{"topic":"x"}', {"topic": "x"}),
    ("a/b/c", '{"n":{"b":[1,"é"]},"z":null}'.encode(), {"topic": "a/b/c", "n": {"b": [1, "é"]}, "z": None}),
    ("a/bc/d", b'{}', {"topic": "a/bc/d"}),
    ("a/b/c", b' {\n "k" : 12345678901234567890 }\n', {"topic": "a/b/c", "k": 12345678901234567890}),
    ("a/b/c", b'{"k":1,"k":2}', {"topic": "a/b/c", "k": 2}),
    ("a/b/c", b'{"topic":"p","topic":"q"}', {"topic": "q"}),
    ("a/b/c", b'status1', None),
    ("a/b/c", b'[1]', None),
    ("a/b/c", b'{"a":1} x', None),
    ("a/b/c", b'', None),
    ("a/b/c", b'\xff{}', None),
]


def test_envelope_golden_cases(spark):
    from telemetra.functions.payloads import envelope

    df = spark.createDataFrame([(t, bytearray(p)) for t, p, _ in ENVELOPES], "topic string, payload binary")
    got = [r["e"] for r in df.select(envelope("payload", "topic").alias("e")).collect()]
    for (topic, payload, want), text in zip(ENVELOPES, got):
        assert (None if text is None else json.loads(text)) == want, payload
        if text is not None:
            names = json.loads(text, object_pairs_hook=lambda pairs: [k for k, _ in pairs])
            assert len(names) == len(set(names)), text


def test_lists_are_matched_by_the_shapes_of_their_filters(spark):
    from collections import Counter as C

    from telemetra.operators.bridge import tag_with_lists

    # Made-up filter lists, some malformed, over made-up paths, one of them landed twice.
    lists = {i: [f"data/site-{i % 7}/#", "alarm/+"] if i % 2 else [f"status/site-{i % 5}/+"] for i in range(73)}
    odd = ["#", "+", "+/#", "/#", "/+", "+/+", "a/#", "a/+/c", "a//c", "a/b#", "a/#/c", "a+/b", "$SYS/#", "$SYS/+", "/",
           "+/b/+", "a/b/c,+/b/c, a/+/#", "A/b/c", "=/b", "a\nb/+"]
    lists |= {100 + i: text.split(",") for i, text in enumerate(odd)}
    paths = ["data/site-3/line/dev", "alarm/x", "status/site-2/dev", "status/site-2/dev/extra", "$SYS/a", "$SYS", "", "/",
             "a", "a/", "a/b", "a/b/c", "a//c", "/b", "b/b/b", "A/b/c", "=/b", "a\nb/c", "a/b/c", "a/x/c/d"]
    df = spark.createDataFrame([*enumerate(paths), (99, None)], "landing_seq long, topic string")
    table = spark.createDataFrame([(lid, ",".join(flt)) for lid, flt in lists.items()] + [(7, None), (8, " , ")],
                                  "list_id long, sub_topics string")
    got = C(tuple(r) for r in tag_with_lists(df, table, ["landing_seq", "topic"]).collect())
    want = C((lid, i, p) for lid, flt in lists.items() for i, p in enumerate(paths)
             if any(brute.mqtt_match(f.strip(" "), p) for f in flt))
    assert got == want
    assert tag_with_lists(df, table.where("false")).columns == ["list_id", "landing_seq", "topic"]
