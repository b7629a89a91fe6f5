"""Typed decoding and the window rollups, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import brute
import pytest
from compare import rows_of

from telemetra.operators import telemetry as TM
from telemetra.operators import windows
from telemetra.plans import rollups
from telemetra.sources.schemas import KAFKA_RECORD_SCHEMA, TELEMETRY_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _records(spark, values):
    rows = [(None, None if v is None else bytearray(v), "k_data", 0, i, T0, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA)


CASES = [
    (b'{"data1":1,"data20":9}', (None, 1), (None, 1)),
    (b'{}', (None, None), (None, None)),
    (b'{"data1":null}', (None, None), (None, None)),
    (b'{"Data1":1}', (None, None), (None, None)),
    (b'{"data1":"12"}', (None, 12), ("bad_field", None)),
    (b'{"data1":1.9}', (None, 1), ("bad_field", None)),
    (b'{"data1":-1.9}', (None, -1), ("bad_field", None)),
    (b'{"data1":true}', ("bad_field", None), ("bad_field", None)),
    (b'{"data1":3000000000}', ("bad_field", None), ("bad_field", None)),
    (b'{"data1":{"x":1}}', ("bad_field", None), ("bad_field", None)),
    (b'{"data1":"abc"}', ("bad_field", None), ("bad_field", None)),
    (b'status1', ("not_json", None), ("not_json", None)),
    (b'{"data1": 7} trailing', ("not_json", None), ("not_json", None)),
    (b'{"a":1}{"b":2}', ("not_json", None), ("not_json", None)),
    (b'[1]', ("not_object", None), ("not_object", None)),
    (b'5', ("not_object", None), ("not_object", None)),
    (b'null', ("not_object", None), ("not_object", None)),
    (b'', ("not_json", None), ("not_json", None)),
    (b'\xff\xfe{}', ("not_utf8", None), ("not_utf8", None)),
    (b'{"data1":1,"data1":2}', ("repeated_member", None), ("repeated_member", None)),
    (None, ("null_value", None), ("null_value", None)),
    (b'{"a":{"b":1}} x', ("not_json", None), ("not_json", None)),
    (b'{"a":[1]}]', ("not_json", None), ("not_json", None)),
    (b'{"a":[1]} {"b":2}', ("not_json", None), ("not_json", None)),
    (b'{"a":"}{","data1":3}', (None, 3), (None, 3)),
    (b'{"n":{"x":[{}]},"data1":2}\n', (None, 2), (None, 2)),
    (b' {"data1":[1,2]} ', ("bad_field", None), ("bad_field", None)),
    (b"{'data1':1}", ("not_json", None), ("not_json", None)),
    (b'{"data1":NaN}', ("not_json", None), ("not_json", None)),
]


@pytest.mark.parametrize("strict", [False, True])
def test_decode_golden_cases(spark, strict):
    got = {r["offset"]: (r["bad_reason"], r["data1"])
           for r in TM.decode_records(_records(spark, [c[0] for c in CASES]), strict=strict).collect()}
    for i, case in enumerate(CASES):
        assert got[i] == case[2 if strict else 1], case[0]


@pytest.mark.parametrize("tables", ["medium", "odd"])
@pytest.mark.parametrize("strict", [False, True])
def test_decode_matches_python_json(spark, request, tables, strict):
    folder = request.getfixturevalue(tables)
    from telemetra.sources.files import read_table

    got = {(r["kafka_topic"], r["partition"], r["offset"]): (r["bad_reason"], r["topic"],
                                                            [r[f"data{i}"] for i in range(1, 11)])
           for r in TM.decode_records(read_table(spark, folder, "broker_records"), strict=strict).collect()}
    for rec in brute.table(folder, "broker_records"):
        reason, topic, vals = brute.decode(rec["value"], strict)
        g = got[(rec["topic"], rec["partition"], rec["offset"])]
        assert g[0] == reason
        if reason is None:
            assert (g[1], g[2]) == (topic, vals)


def _expected(folder, kind):
    typed = brute.typed_rows(brute.table(folder, "broker_records"))
    res = brute.tumbling(typed) if kind == "tumbling" else brute.sessions(typed)
    return Counter((k[0], k[1], *v) for k, v in res.items())


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_tumbling_rollup_matches_python(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert rows_of(rollups.tumbling_rollup(spark, folder)) == _expected(folder, "tumbling")


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_session_rollup_matches_python(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert rows_of(rollups.session_rollup(spark, folder)) == _expected(folder, "sessions")


@pytest.mark.parametrize("chunk_us", [700_000, 1_000_000, 3_000_000, 60_000_000])
def test_session_chunking_does_not_change_sessions(spark, odd, chunk_us):
    typed = rollups.telemetry(spark, odd)
    got = rows_of(windows.session_rollup(typed, chunk_micros=chunk_us))
    assert got == _expected(odd, "sessions")


def _ms(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


GOLDEN = [("A", 0, 1, 10), ("A", 999, 5, 2), ("A", 1999, 3, 4), ("A", 3000, None, 7), ("A", 4999, 2, 2),
          ("A", 5000, 100, 1), ("B", 0, -3, -4), ("B", 12000, None, None), ("C", 0, 46341, 46341),
          ("C", 0, 2147483647, 1), (None, 0, 7, 7)]


def _golden_frame(spark):
    rows = [(t, d1, d2, *([None] * 8), (T0.replace(year=1970, month=1, day=1) + dt.timedelta(milliseconds=ms)))
            for t, ms, d1, d2 in GOLDEN]
    return spark.createDataFrame(rows, TELEMETRY_SCHEMA)


def test_tumbling_golden_windows(spark):
    got = rows_of(windows.tumbling_rollup(_golden_frame(spark)))
    want = Counter([
        ("A", _ms(0), _ms(5000), 5, 10, 11, 25, 12), ("A", _ms(5000), _ms(10000), 100, 1, 100, 1, 100),
        ("B", _ms(0), _ms(5000), -3, -4, -3, -4, 12), ("B", _ms(10000), _ms(15000), None, None, None, None, None),
        ("C", _ms(0), _ms(5000), 2147483647, 46341, 2147529988, 46342, 2147488281),
        (None, _ms(0), _ms(5000), 7, 7, 7, 7, 49)])
    assert got == want


@pytest.mark.parametrize("chunk_us", [1_000, 999_000, 10_000_000])
def test_session_golden_windows(spark, chunk_us):
    got = rows_of(windows.session_rollup(_golden_frame(spark), chunk_micros=chunk_us))
    want = Counter([
        ("A", _ms(0), _ms(2999), 5, 10, 9, 16, 12), ("A", _ms(3000), _ms(4000), None, 7, None, 7, None),
        ("A", _ms(4999), _ms(6000), 100, 2, 102, 3, 100), ("B", _ms(0), _ms(1000), -3, -4, -3, -4, 12),
        ("B", _ms(12000), _ms(13000), None, None, None, None, None),
        ("C", _ms(0), _ms(1000), 2147483647, 46341, 2147529988, 46342, 2147488281),
        (None, _ms(0), _ms(1000), 7, 7, 7, 7, 49)])
    assert got == want


def test_typed_rows_keep_declared_schema(spark, small):
    typed = rollups.telemetry(spark, small)
    assert [(f.name, f.dataType) for f in typed.schema.fields] == \
        [(f.name, f.dataType) for f in TELEMETRY_SCHEMA.fields]
