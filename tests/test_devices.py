"""Device state, sequences, summaries and estimates against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import brute
import pytest
from compare import rows_of

from telemetra.operators import devices as device_operators
from telemetra.operators import sequences
from telemetra.operators.anomaly import flag_unusual
from telemetra.plans import devices
from telemetra.sources.schemas import TELEMETRY_SCHEMA

TABLES = ["medium", "odd"]


def _typed(folder):
    return brute.typed_rows(brute.table(folder, "broker_records"))


@pytest.mark.parametrize("tables", TABLES)
def test_last_reading(spark, request, tables):
    folder = request.getfixturevalue(tables)
    best = {}
    for r in _typed(folder):
        if r["topic"] is None:
            continue
        k = (brute.micros(r["ts"]), r["kafka_topic"], r["partition"], r["offset"])
        if r["topic"] not in best or k > best[r["topic"]][0]:
            best[r["topic"]] = (k, r)
    want = Counter((t, brute.naive(r["ts"]), r["data1"], r["data2"]) for t, (_, r) in best.items())
    assert rows_of(devices.device_last_reading(spark, folder)) == want


@pytest.mark.parametrize("tables", TABLES)
def test_counter_resets(spark, request, tables):
    folder = request.getfixturevalue(tables)
    by = defaultdict(list)
    for r in _typed(folder):
        if r["topic"] is not None and r["data2"] is not None:
            by[r["topic"]].append(r)
    want = Counter()
    for t, rs in by.items():
        rs.sort(key=lambda r: (brute.micros(r["ts"]), r["kafka_topic"], r["partition"], r["offset"]))
        for a, b in zip(rs, rs[1:]):
            if b["data2"] < a["data2"]:
                want[(t, brute.naive(b["ts"]), a["data2"], b["data2"])] += 1
    assert rows_of(devices.counter_resets(spark, folder)) == want


@pytest.mark.parametrize("tables", TABLES)
def test_hourly_summary_and_coverage(spark, request, tables):
    folder = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for r in _typed(folder):
        groups[(r["topic"], brute.hour(r["ts"]))].append(r)
    want = Counter()
    cover = Counter()
    for (t, h), rs in groups.items():
        d1 = [r["data1"] for r in rs if r["data1"] is not None]
        want[(t, h, len(rs), len(rs) - len(d1), min(d1) if d1 else None, max(d1) if d1 else None,
              round(sum(d1) / len(d1), 9) if d1 else None)] += 1
        if t is not None:
            n = len({brute.micros(r["ts"]) // 5_000_000 for r in rs})
            cover[(t, h, n, round(n / 720, 9))] += 1
    assert rows_of(devices.hourly_device_summary(spark, folder)) == want
    assert rows_of(devices.device_window_coverage(spark, folder)) == cover


@pytest.mark.parametrize("tables", TABLES)
def test_session_stats(spark, request, tables):
    folder = request.getfixturevalue(tables)
    by = defaultdict(list)
    for r in _typed(folder):
        by[r["topic"]].append(brute.micros(r["ts"]))
    want = Counter()
    for t, ts in by.items():
        ts.sort()
        sessions, cur = [], [ts[0]]
        for a, b in zip(ts, ts[1:]):
            if b - a > 1_000_000:
                sessions.append(cur)
                cur = []
            cur.append(b)
        sessions.append(cur)
        want[(t, len(sessions), len(ts), max(len(s) for s in sessions),
              max((s[-1] - s[0]) // 1000 for s in sessions))] += 1
    assert rows_of(devices.device_session_stats(spark, folder)) == want


def test_approximations_within_bounds(spark, medium):
    typed = _typed(medium)
    exact = defaultdict(set)
    for r in typed:
        if r["topic"] is not None:
            exact[(r["kafka_topic"], brute.hour(r["ts"]))].add(r["topic"])
    got = {(r[0], r[1]): r[2] for r in devices.approx_distinct_devices(spark, medium).collect()}
    errors = [abs(got[k] - len(v)) / len(v) for k, v in exact.items()]
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    values = defaultdict(list)
    for r in typed:
        if r["topic"] is not None and r["data1"] is not None:
            values[r["topic"]].append(r["data1"])
    for row in devices.approx_reading_quantiles(spark, medium).collect():
        vals = sorted(values[row["topic"]])
        n = len(vals)
        assert row["n"] == n
        for q, got_v in ((0.5, row["p50"]), (0.99, row["p99"])):
            lo = sum(v < got_v for v in vals)
            hi = sum(v <= got_v for v in vals)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_previous_row_across_many_chunks(spark):
    # Made-up sequence: one hot key with rows spread over many tiny chunks, one quiet key.
    rows = [("hot", i * 7, i % 13) for i in range(400)] + [("quiet", 5, 1), ("quiet", 9000, 2)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = {(r["k"], r["t"]): (None if r["prev"] is None else r["prev"]["t"])
           for r in sequences.with_previous(df, ["k"], ["t"], ["v"], chunk_width=50).collect()}
    want = {}
    for key in ("hot", "quiet"):
        ts = sorted(t for k, t, _ in rows if k == key)
        want.update({(key, b): a for a, b in zip([None] + ts, ts)})
    assert got == want
    prior = {(r["k"], r["t"]): r["prior_max"]
             for r in sequences.with_running_max_before(df, ["k"], "t", "v", chunk_width=50).collect()}
    for key in ("hot", "quiet"):
        seen = None
        for k, t, v in sorted(r for r in rows if r[0] == key):
            assert prior[(k, t)] == seen
            seen = v if seen is None else max(seen, v)


def test_rows_of_one_burst_are_ordered_in_many_pieces(spark):
    # Made-up burst: most rows of one key within one chunk, some at the same instant; and a quiet key.
    rows = [("hot", 1000 + i // 3, i, i % 17) for i in range(900)] + [("quiet", 5, 1, 1), ("quiet", 1100, 2, 2)]
    df = spark.createDataFrame(rows, "k string, t long, n long, v long")
    chunks = sequences._chunked(df, ["k"], "t", 10**6, least_rows=50).groupBy("k", sequences.CHUNK).count().collect()
    assert max(r["count"] for r in chunks) <= 2 * len(rows) / 8
    got = {(r["k"], r["n"]): r["prev"] and (r["prev"]["t"], r["prev"]["n"], r["prev"]["v"])
           for r in sequences.with_previous(df, ["k"], ["t", "n"], ["v"], 10**6, least_rows=50).collect()}
    want = {}
    for key in ("hot", "quiet"):
        ordered = sorted(r[1:] for r in rows if r[0] == key)
        want.update({(key, row[1]): before for before, row in zip([None, *ordered], ordered)})
    assert got == want


def test_silences_and_sessions_of_any_length(spark):
    # Made-up arrivals around the edges of stretches.
    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    seconds = [0, 1, 59.5, 60, 120, 180.000001, 181, 300, 300, 361, 1000]
    df = spark.createDataFrame([(i, "data/a/b", base + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)],
                               "landing_seq long, topic string, arrived_at timestamp")
    for least in (0, 1, 60, 100):
        want = Counter(int((b - a) * 1000 + 1e-6) for a, b in zip(seconds, seconds[1:]) if round(b - a, 6) > least)
        assert Counter(r["gap_ms"] for r in device_operators.silence_gaps(df, least).collect()) == want
        stats = device_operators.session_stats(df.withColumnRenamed("arrived_at", "ts"), least).collect()
        assert [(r["sessions"], r["rows"]) for r in stats] == [(sum(want.values()) + 1, len(seconds))]


def test_anomaly_profile_finds_injected_outliers(spark):
    # Made-up readings: steady noise per device with a few planted spikes.
    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows, planted = [], set()
    for d in range(5):
        for i in range(300):
            v = 100 + d * 10 + int(5 * math.sin(i))
            if i in (50, 150, 250):
                v += 500
                planted.add((f"dev-{d}", i))
            rows.append((f"dev-{d}", v, i, *([None] * 8), base + dt.timedelta(seconds=i)))
    df = spark.createDataFrame(rows, TELEMETRY_SCHEMA)
    flagged = {(r["topic"], r["data2"]) for r in flag_unusual(df, ["data1"]).collect()}
    assert flagged == planted
