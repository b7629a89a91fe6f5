"""Closing a device's last windows or bursts while its input is silent.

A watermark only moves when data arrives, so with native windows the last window of a
quiet device stays open until some later record shows up. Here each device keeps its open
windows in the state store, each with a deadline on the wall clock that its rows push back.
A window is emitted once: when its deadline passes, or when the device's own records
have moved on by more than the allowed delay. The device remembers up to where it has
emitted, so a row that comes too late is counted and never makes a second one.

The per-device state logic runs in Python through ``applyInPandasWithState``
(Arrow batches per device and micro-batch); the decode before it stays in the JVM.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from telemetra.operators.telemetry import typed_telemetry

# The state function is shipped to the Python workers with its code, so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW_MICROS = 5_000_000

ROLLUP_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("g_data1", T.IntegerType()),
    T.StructField("g_data2", T.IntegerType()),
    T.StructField("acc_data1", T.LongType()),
    T.StructField("acc_data2", T.LongType()),
    T.StructField("data1xdata2", T.LongType()),
])

#: ``late_rows`` counts the device's rows that came too late since its last row here. A device that sends
#: nothing more gets a row without a window for them.
CLOSED_SCHEMA = T.StructType([*ROLLUP_SCHEMA, T.StructField("late_rows", T.LongType())])

STATE_SCHEMA = T.StructType([
    T.StructField("open", T.StringType()),  # JSON: [start, until, measures, deadline] of each open window
    T.StructField("closed", T.LongType()),  # where the latest emitted window ends
    T.StructField("late", T.LongType()),
])

#: How far a device's records may be behind its latest, and how long a silent device is remembered.
DELAY_MICROS, REMEMBERED_MS = 300_000_000, 3_600_000


#: Windows are the columns of an integer array. Its rows, and how each is joined for windows that become one: start,
#: last moment, deadline, largest data1 and data2, their sums, their largest product, and how many rows came.
JOINED = (np.minimum, np.maximum, np.maximum, np.maximum, np.maximum, np.add, np.add, np.maximum, np.add)
#: Stands for a null. A sum is null where the same column's largest value is.
ABSENT = np.iinfo(np.int64).min
NULL_OF = (3, 4, 3, 4, 7)


def _joined(windows: np.ndarray) -> np.ndarray:
    """The windows by start, with those that touch made one."""
    if not windows.shape[1]:
        return windows
    windows = windows[:, np.argsort(windows[0], kind="stable")]
    apart = windows[0, 1:] > np.maximum.accumulate(windows[1])[:-1]
    first = np.concatenate(([0], np.flatnonzero(apart) + 1))
    return np.stack([join.reduceat(row, first) for join, row in zip(JOINED, windows)])


def _row_windows(rows: pd.DataFrame, width: int, gap: int | None, deadline: int) -> np.ndarray:
    """The window of every row, or the burst that it makes alone where a ``gap`` is given."""
    rows = rows[rows["_us"].notna()]
    times = rows["_us"].to_numpy("int64")
    start, length = (times // width * width, width - 1) if gap is None else (times, gap)
    (one, has_one), (two, has_two) = ((rows[name].fillna(0).to_numpy("int64"), rows[name].notna().to_numpy())
                                      for name in ("data1", "data2"))
    return np.stack([start, start + length, np.full(len(times), deadline), np.where(has_one, one, ABSENT),
                     np.where(has_two, two, ABSENT), one, two, np.where(has_one & has_two, one * two, ABSENT),
                     np.ones(len(times), np.int64)])


def _stored(windows: np.ndarray) -> str:
    return json.dumps([[w[0], w[1], [None if w[n] == ABSENT else w[m] for m, n in enumerate(NULL_OF, 3)], w[2]]
                       for w in windows.T.tolist()])


def _restored(stored: str) -> np.ndarray:
    columns = [[start, until, deadline, *[(0 if m in (2, 3) else ABSENT) if value is None else value
                                          for m, value in enumerate(measures)], 0]
               for start, until, measures, deadline in json.loads(stored)]
    return _joined(np.array(columns, np.int64).reshape(-1, len(JOINED)).T)


def _closed_rows(topic: str | None, windows: np.ndarray, late: int, after: int) -> pd.DataFrame:
    """Rows of ``CLOSED_SCHEMA``, the late rows with the first; a window ends ``after`` its last moment."""
    bounds = windows[0], windows[1] + after * (windows[1] != ABSENT)
    columns = {"topic": [topic] * windows.shape[1]}
    columns |= {name: pd.to_datetime(bound.view("datetime64[us]"), utc=True)
                for name, bound in zip(("window_start", "window_end"), bounds)}
    for m, (field, n) in enumerate(zip(ROLLUP_SCHEMA[3:], NULL_OF), 3):
        null = windows[n] == ABSENT
        values = np.where(null, 0, windows[m]).astype("int32" if field.dataType == T.IntegerType() else "int64")
        columns[field.name] = pd.arrays.IntegerArray(values, null)
    columns["late_rows"] = np.where(np.arange(windows.shape[1]) == 0, late, 0)
    return pd.DataFrame(columns)


def make_closer(width_micros: int = WINDOW_MICROS, idle_timeout_ms: int = 5_000, gap_micros: int | None = None,
                delay_micros: int = DELAY_MICROS, remembered_ms: int = REMEMBERED_MS):
    """The per-device state function for ``applyInPandasWithState``."""

    def close_windows(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        stored, closed, late = state.get if state.exists else ("[]", None, 0)
        opened = _restored(stored)
        for rows in () if state.hasTimedOut else batches:
            pieces = _joined(_row_windows(rows, width_micros, gap_micros, now + idle_timeout_ms))
            if closed is not None:
                # The first open window that ends after a piece begins is the only one that may touch it first.
                begins = np.append(opened[0], np.iinfo(np.int64).max)[np.searchsorted(opened[1], pieces[0])]
                in_time = (begins <= pieces[1]) | (pieces[0] > closed)
                late += int(pieces[-1, ~in_time].sum())
                pieces = pieces[:, in_time]
            opened = _joined(np.hstack([opened, pieces]))
        due = (opened[2] <= now) | (opened[1] + delay_micros < opened[1].max(initial=0))
        done, opened = opened[:, due], opened[:, ~due]
        waiting, emitted = opened.shape[1] > 0, done
        if done.shape[1]:
            closed = int(done[1].max()) if closed is None else max(closed, int(done[1].max()))
        elif state.hasTimedOut and not waiting and late:
            emitted = np.full((len(JOINED), 1), ABSENT)
        told, late = late, 0 if emitted.shape[1] else late
        if state.hasTimedOut and not waiting and not done.shape[1]:
            state.remove()  # silent for so long that its windows are forgotten
        else:
            state.update((_stored(opened), closed, late))
            state.setTimeoutDuration(max(int(opened[2].min()) - now, 1) if waiting else remembered_ms)
        if emitted.shape[1]:
            yield _closed_rows(key[0], emitted, told, int(gap_micros is None))

    return close_windows


def idle_closing_rollup(records: DataFrame, width_micros: int = WINDOW_MICROS,
                        idle_timeout_ms: int = 5_000, processing_time: bool = False, gap_micros: int | None = None,
                        delay_micros: int = DELAY_MICROS) -> DataFrame:
    """Per-device rollups of 5-second windows, each emitted once and the last after ``idle_timeout_ms`` of silence.

    With ``gap_micros`` they are rollups of bursts, which end after a longer silence than that in the
    records' times. With ``processing_time`` rows are windowed on the time they are processed;
    otherwise on the record time.
    """
    typed = typed_telemetry(records)
    clock = F.current_timestamp() if processing_time else F.col("ts")
    rows = typed.select("topic", "data1", "data2", F.unix_micros(clock).alias("_us"))
    return rows.groupBy("topic").applyInPandasWithState(
        make_closer(width_micros, idle_timeout_ms, gap_micros, delay_micros), CLOSED_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.ProcessingTimeTimeout)
