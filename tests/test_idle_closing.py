"""The state of one device: open windows, deadlines and late rows."""

from __future__ import annotations

import time

import pandas as pd
import pytest

from telemetra.streaming.idle import make_closer

SECOND = 1_000_000


class State:
    """One device's state and a clock, with the methods that the state function uses."""

    def __init__(self):
        self.get, self.now, self.due, self.hasTimedOut = None, 0, None, False

    exists = property(lambda self: self.get is not None)

    def getCurrentProcessingTimeMs(self):
        return self.now

    def update(self, value):
        self.get = value

    def remove(self):
        self.get = self.due = None

    def setTimeoutDuration(self, duration):
        self.due = self.now + duration

    def send(self, closer, *times):
        rows = pd.DataFrame({"data1": 1, "data2": 2, "_us": [int(t * SECOND) for t in times]})
        return self.results(closer(("d",), iter([rows]), self))

    def wait(self, closer, milliseconds):
        """What is emitted while nothing arrives."""
        end, found = self.now + milliseconds, []
        while self.due is not None and self.due <= end:
            self.now, self.hasTimedOut = self.due, True
            found += self.results(closer(("d",), iter(()), self))
            self.hasTimedOut = False
        self.now = end
        return found

    @staticmethod
    def results(frames):
        second = lambda t: None if pd.isna(t) else t.timestamp()
        return [(second(r.window_start), second(r.window_end), None if pd.isna(r.acc_data1) else int(r.acc_data1), int(r.late_rows))
                for frame in frames for r in frame.itertuples()]


def test_each_window_has_its_own_deadline_and_late_rows_are_counted():
    state, closer = State(), make_closer(idle_timeout_ms=1000, remembered_ms=60_000)
    assert state.send(closer, 1, 6, 7) == []
    state.now += 500
    assert state.send(closer, 2) == []  # the older window waits longer than the newer one
    assert state.wait(closer, 600) == [(5.0, 10.0, 2, 0)]
    assert state.send(closer, 3) == []  # still open
    assert state.wait(closer, 2000) == [(0.0, 5.0, 3, 0)]
    assert state.send(closer, 4, 8) == []
    assert state.send(closer, 11) == []
    assert state.wait(closer, 2000) == [(10.0, 15.0, 1, 2)]
    assert state.send(closer, 1) == []
    assert state.wait(closer, 100_000) == [(None, None, None, 1)]
    assert not state.exists


def test_windows_close_when_the_device_has_moved_on():
    state, closer = State(), make_closer(delay_micros=10 * SECOND)
    assert state.send(closer, 1, 30) == [(0.0, 5.0, 1, 0)]


@pytest.mark.parametrize("parts", [[(1, 1.5, 2.5, 4)], [(4,), (2.5,), (1,), (1.5,)], [(1, 2.5), (1.5, 4)]])
def test_bursts_grow_together(parts):
    state, closer = State(), make_closer(gap_micros=SECOND, idle_timeout_ms=1000)
    for times in parts:
        assert state.send(closer, *times) == []
    assert state.wait(closer, 5000) == [(1.0, 3.5, 3, 0), (4.0, 5.0, 1, 0)]
    assert state.send(closer, 2) == state.wait(closer, 5000) == []


def test_a_device_with_very_many_windows_is_closed_in_little_time():
    state, closer, count = State(), make_closer(), 100_000
    began = time.monotonic()
    found = state.send(closer, *range(1, 5 * count, 5)) + state.wait(closer, 10_000)
    assert time.monotonic() - began < 30
    assert found == [(5.0 * n, 5.0 * n + 5, 1, 0) for n in range(count)]


def test_nulls_of_one_window_stay_null_across_batches():
    state, closer = State(), make_closer(idle_timeout_ms=1000)
    for one, two in ((None, 3), (None, -7)):
        rows = pd.DataFrame({"data1": [one], "data2": [two], "_us": [SECOND]}).astype({"data1": "float64"})
        assert list(closer(("d",), iter([rows]), state)) == []
    state.now, state.hasTimedOut = 5000, True
    (frame,) = closer(("d",), iter(()), state)
    assert frame.iloc[0, 3:].isna().tolist() == [True, False, True, False, True, False]
    assert frame[["g_data2", "acc_data2"]].iloc[0].tolist() == [3, -4]
