"""Sink shaping and the SQL rollup table jobs against plain-Python versions."""

from __future__ import annotations

import json
from collections import Counter

import brute
import pytest
from compare import rows_of

from telemetra.operators import rollup_table as RT
from telemetra.plans import records, rollup_table, rollups

TABLES = ["medium", "odd"]


def _text(ts):
    return ts.strftime("%Y-%m-%d %H:%M:%S")


def _fresh(folder):
    typed = brute.typed_rows(brute.table(folder, "broker_records"))
    return [(k[0], _text(k[1]), _text(v[0]), *v[1:]) for k, v in brute.tumbling(typed).items()]


@pytest.mark.parametrize("tables", TABLES)
def test_rollup_to_database_rows(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert rows_of(rollups.rollup_to_database(spark, folder)) == Counter(_fresh(folder))


@pytest.mark.parametrize("tables", TABLES)
def test_merge_upsert(spark, request, tables):
    folder = request.getfixturevalue(tables)
    fresh = _fresh(folder)
    keys = {r[:3] for r in fresh}
    old = [tuple(r.values()) for r in brute.table(folder, "db_rollups")]
    want = Counter(set(r for r in old if r[:3] not in keys)) + Counter(fresh)
    assert rows_of(rollup_table.rollup_merge_upsert(spark, folder)) == want


def test_merge_is_idempotent(spark, odd):
    fresh = rollup_table._fresh(spark, odd)
    once = RT.merge_upsert(rollup_table._table(spark, odd), fresh)
    twice = RT.merge_upsert(once, fresh)
    assert rows_of(once) == rows_of(twice)


@pytest.mark.parametrize("tables", TABLES)
def test_backfill(spark, request, tables):
    folder = request.getfixturevalue(tables)
    lo, hi = "2025-06-02 00:10:00", "2025-06-02 00:20:00"
    old = [tuple(r.values()) for r in brute.table(folder, "db_rollups")]

    def inside(text):
        return text is not None and len(text) >= 19 and lo <= text[:19] < hi

    want = Counter(r for r in old if not inside(r[1])) + Counter(r for r in _fresh(folder) if inside(r[1]))
    assert rows_of(rollup_table.rollup_backfill_overwrite(spark, folder)) == want


def test_kafka_records_and_conformance(spark, odd):
    typed = brute.typed_rows(brute.table(odd, "broker_records"))
    maxima = {(k[0], k[1]): v for k, v in brute.tumbling(typed).items()}
    conformed = rollups.conform_to_schema(spark, odd)
    assert [f.dataType.simpleString() for f in conformed.schema.fields] == \
        ["string", "timestamp", "timestamp", "bigint", "bigint"]
    want = Counter((k[0], k[1], v[0], v[1], v[2]) for k, v in maxima.items())
    assert rows_of(conformed) == want
    got = Counter()
    for r in rollups.rollup_to_kafka(spark, odd).collect():
        assert r["kafka_topic"] == "kafka_data"
        obj = json.loads(r["value"])
        assert set(obj) == {"topic", "window_start", "window_end", "g_data1", "g_data2"}
        got[json.dumps(obj, sort_keys=True)] += 1
    expect = Counter(json.dumps({"topic": k[0], "window_start": _text(k[1]) + "Z", "window_end": _text(v[0]) + "Z",
                                 "g_data1": v[1], "g_data2": v[2]}, sort_keys=True) for k, v in maxima.items())
    assert got == expect


def test_json_encode(spark, odd):
    typed = brute.typed_rows(brute.table(odd, "broker_records"))
    want = Counter(json.dumps({"topic": r["topic"], **{f"data{i}": r[f"data{i}"] for i in range(1, 11)},
                               "ts": brute.naive(r["ts"]).strftime("%Y-%m-%d %H:%M:%S.%f")[:-3] + "Z"},
                              sort_keys=True) for r in typed)
    got = Counter(json.dumps(json.loads(r["json"]), sort_keys=True) for r in records.json_encode(spark, odd).collect())
    assert got == want


def test_quarantine_and_table_write(spark, odd):
    recs = [r for r in brute.table(odd, "broker_records") if r["topic"].startswith("k_data")]
    bad = Counter()
    for r in recs:
        reason = brute.decode(r["value"])[0]
        if reason is not None:
            bad[(r["topic"], r["partition"], r["offset"], None if r["value"] is None else bytes(r["value"]), reason)] += 1
    assert rows_of(records.bad_record_quarantine(spark, odd)) == bad
    written = records.telemetry_table_write(spark, odd)
    typed = brute.typed_rows(brute.table(odd, "broker_records"))
    ids = {(r["kafka_topic"], r["partition"], r["offset"]) for r in typed}
    got = [tuple(r[:3]) for r in written.select("kafka_topic", "partition", "offset").collect()]
    assert len(got) == len(set(got)) and set(got) == ids
