"""Plain-Python versions of the jobs' semantics, used as test oracles.

They process rows one at a time on the test machine and are only meant for the
small tables the tests read.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_INT_TEXT = re.compile(r"\s*[+-]?[0-9]+\s*")
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


class Repeated(Exception):
    pass


def _pairs_no_repeat(pairs):
    seen = set()
    for k, _ in pairs:
        if k in seen:
            raise Repeated(k)
        seen.add(k)
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def shape(payload: bytes | None) -> str | None:
    if payload is None:
        return None
    try:
        text = bytes(payload).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "not_json"
    return "object" if isinstance(value, dict) else "other_json"


def envelope(payload: bytes, topic: str):
    if shape(payload) != "object":
        return None
    obj = json.loads(bytes(payload).decode("utf-8"))
    if "topic" in obj:
        return obj
    return {"topic": topic, **obj}


def _as_int(x, strict: bool):
    """(ok, value) for one member value."""
    if x is None:
        return True, None
    if isinstance(x, bool) or isinstance(x, (dict, list)):
        return False, None
    if isinstance(x, int):
        return (INT_MIN <= x <= INT_MAX), (x if INT_MIN <= x <= INT_MAX else None)
    if strict:
        return False, None
    if isinstance(x, float):
        if math.isnan(x) or math.isinf(x):
            return False, None
        v = math.trunc(x)
        return (INT_MIN <= v <= INT_MAX), (v if INT_MIN <= v <= INT_MAX else None)
    if isinstance(x, str):
        if not _INT_TEXT.fullmatch(x):
            return False, None
        v = int(x)
        return (INT_MIN <= v <= INT_MAX), (v if INT_MIN <= v <= INT_MAX else None)
    return False, None


def decode(value: bytes | None, strict: bool = False):
    """(reason, topic, [data1..data10]) with reason None for a good record."""
    if value is None:
        return "null_value", None, None
    s = shape(value)
    if s != "object":
        return {"not_utf8": "not_utf8", "not_json": "not_json", "other_json": "not_object"}[s], None, None
    text = bytes(value).decode("utf-8")
    try:
        obj = json.loads(text, object_pairs_hook=_pairs_no_repeat)
    except Repeated:
        return "repeated_member", None, None
    vals = []
    for i in range(1, 11):
        ok, v = _as_int(obj.get(f"data{i}"), strict)
        if not ok:
            return "bad_field", None, None
        vals.append(v)
    topic = obj.get("topic")
    return None, (topic if isinstance(topic, str) else None), vals


def typed_rows(records, prefix="k_data", strict=False):
    """Good device-route records as dicts with topic, data1..data10, ts and ids."""
    out = []
    for r in records:
        if r["topic"] is None or not r["topic"].startswith(prefix):
            continue
        reason, topic, vals = decode(r["value"], strict)
        if reason is None:
            row = {"topic": topic, "ts": r["timestamp"], "kafka_topic": r["topic"],
                   "partition": r["partition"], "offset": r["offset"]}
            row.update({f"data{i + 1}": v for i, v in enumerate(vals)})
            out.append(row)
    return out


def micros(ts: datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    d = ts - EPOCH
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


def from_micros(us: int) -> datetime:
    return (EPOCH + timedelta(microseconds=us)).replace(tzinfo=None)


def _measures(rows):
    d1 = [r["data1"] for r in rows if r["data1"] is not None]
    d2 = [r["data2"] for r in rows if r["data2"] is not None]
    prods = [r["data1"] * r["data2"] for r in rows if r["data1"] is not None and r["data2"] is not None]
    return (max(d1) if d1 else None, max(d2) if d2 else None, sum(d1) if d1 else None,
            sum(d2) if d2 else None, max(prods) if prods else None)


def tumbling(rows, size_us=5_000_000):
    groups = defaultdict(list)
    for r in rows:
        us = micros(r["ts"])
        groups[(r["topic"], us - us % size_us)].append(r)
    return {(k[0], from_micros(k[1])): (from_micros(k[1] + size_us), *_measures(v))
            for k, v in groups.items()}


def sessions(rows, gap_us=1_000_000):
    by_topic = defaultdict(list)
    for r in rows:
        by_topic[r["topic"]].append(r)
    out = {}
    for topic, rs in by_topic.items():
        rs.sort(key=lambda r: micros(r["ts"]))
        cur, last = [], None
        for r in rs + [None]:
            us = micros(r["ts"]) if r is not None else None
            if r is None or (last is not None and us - last > gap_us):
                if cur:
                    start = micros(cur[0]["ts"])
                    end = micros(cur[-1]["ts"]) + gap_us
                    out[(topic, from_micros(start))] = (from_micros(end), *_measures(cur))
                cur = []
            if r is not None:
                cur.append(r)
                last = us
    return out


def mqtt_match(filt: str, topic: str) -> bool:
    """MQTT filter matching by the standard's level rules."""
    fl = filt.split("/")
    for i, p in enumerate(fl):
        if ("+" in p or "#" in p) and p not in ("+", "#"):
            return False
        if p == "#" and i != len(fl) - 1:
            return False
    if fl[0] in ("+", "#") and topic.startswith("$"):
        return False
    tl = topic.split("/")
    for i, p in enumerate(fl):
        if p == "#":
            return len(tl) >= i
        if i >= len(tl):
            return False
        if p != "+" and p != tl[i]:
            return False
    return len(tl) == len(fl)


def filter_items(sub_topics: str):
    return [x.strip(" ") for x in sub_topics.split(",") if x.strip(" ")]


def table(tables_dir: str, name: str) -> list[dict]:
    """All rows of a table as dicts (times as aware UTC datetimes)."""
    import pyarrow.parquet as pq

    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def naive(ts: datetime) -> datetime:
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def route(topic: str):
    parts = topic.split("/")
    return "k_" + "".join(parts[:3]) if len(parts) >= 3 else None


def hour(ts: datetime) -> datetime:
    us = micros(ts)
    return from_micros(us - us % 3_600_000_000)
