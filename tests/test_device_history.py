"""Alarms with the reading before them, rollups rebuilt from landing, the rollup table's audit, the state table."""

from __future__ import annotations

import datetime as dt

from compare import rows_of

from telemetra.operators import devices as D
from telemetra.operators import rollup_table as RT
from telemetra.plans import devices, rollups, streams


def _at(second: float) -> dt.datetime:
    return dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)


def test_alarms_get_the_last_usable_reading(spark):
    made_up = [(1, "data/a/b", b'{"data1":1,"data2":"7"}', 0), (2, "data/a/b", b'{"data1":2,"data1":3}', 900),
               (3, "data/a/b", b'{"data1":true}', 901), (4, "alarm/a/b", b"hot", 900), (5, "alarm/a/b", b"\xff", 5000),
               (5, "alarm/a/b", b"\xff", 5000), (6, "alarm/c", b"x", 9), (7, "alarm", b"x", 9), (8, "data/c", b"{}", 10)]
    landed = spark.createDataFrame([(n, t, bytearray(p), _at(s)) for n, t, p, s in made_up],
                                   "landing_seq long, topic string, payload binary, arrived_at timestamp")
    got = {r.landing_seq: (r.device, r.alarm, r.data1, r.data2) for r in D.alarm_context(landed).collect()}
    assert got == {4: ("a/b", "hot", 3, None), 5: ("a/b", None, 3, None), 6: ("c", "x", None, None)}


def test_audit_names_each_difference(spark):
    table = lambda rows: spark.createDataFrame([(t, "s", "e", a, None, 1, 1, 1) for t, a in rows], (
        "topic string, window_start string, window_end string, g_data1 int, g_data2 int, acc_data1 long, "
        "acc_data2 long, data1xdata2 long"))
    stored = table([("same", 1), ("same", 1), ("other", 2), ("other", 3), ("old", 1), (None, None)])
    fresh = table([("same", 1), ("other", 2), ("new", 1), (None, None)])
    got = {r.topic: r.status for r in RT.compare_with_fresh(stored, fresh).collect()}
    assert got == {"other": "differs", "old": "extra", "new": "missing"}


def test_state_table_holds_the_last_readings(spark, small):
    assert rows_of(streams.device_state_upsert(spark, small)) == rows_of(devices.device_last_reading(spark, small))


def test_rollup_from_landing_counts_retries_once(spark, odd):
    rows = rollups.rollup_rebuild_from_landing(spark, odd).collect()
    assert rows and len({(r.topic, r.window_start) for r in rows}) == len(rows)
