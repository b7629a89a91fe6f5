"""Reading anomalies against a profile learned from each device's own history.

The profile of a device is the median and inter-quartile range of each reading,
estimated with ``percentile_approx`` (bounded sketches, merged across tasks, so
a hot device costs no more memory than a quiet one). A reading's score is its
distance from the device median in robust standard deviations
(``IQR / 1.349``); a row is flagged when its largest score passes the threshold
and the device has enough history to trust its profile.

The profile has one row per device. It is broadcast to the rows when a count
shows it is small enough; otherwise the rows join it by device in a shuffle
join, where adaptive execution splits a hot device's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IQR_TO_SIGMA = 1.349          # IQR of a normal distribution in standard deviations
DEFAULT_THRESHOLD = 6.0       # robust deviations that count as unusual
MIN_HISTORY = 20              # readings needed before a device is scored
BROADCAST_DEVICES = 1_000_000  # largest profile table sent to every task


def learn_profiles(telemetry: DataFrame, readings: list[str], accuracy: int = 1_000) -> DataFrame:
    """Per device: count, median and robust spread of each reading."""
    aggs = [F.count(F.lit(1)).alias("history")]
    for r in readings:
        aggs.append(F.percentile_approx(r, [0.25, 0.5, 0.75], accuracy).alias(f"_q_{r}"))
    prof = telemetry.where(F.col("topic").isNotNull()).groupBy("topic").agg(*aggs)
    cols = ["topic", "history"]
    for r in readings:
        q = F.col(f"_q_{r}")
        cols.append(q[1].cast("double").alias(f"median_{r}"))
        cols.append(F.greatest((q[2] - q[0]) / F.lit(IQR_TO_SIGMA), F.lit(1.0)).alias(f"spread_{r}"))
    return prof.select(*cols)


def score(telemetry: DataFrame, profiles: DataFrame, readings: list[str],
          threshold: float = DEFAULT_THRESHOLD, min_history: int = MIN_HISTORY,
          broadcast_limit: int = BROADCAST_DEVICES) -> DataFrame:
    """Rows whose readings are unusual for their device, with the score."""
    small = profiles.count() <= broadcast_limit
    side = F.broadcast(profiles) if small else profiles
    joined = telemetry.join(side, "topic", "inner").where(F.col("history") >= min_history)
    parts = [F.abs(F.col(r) - F.col(f"median_{r}")) / F.col(f"spread_{r}") for r in readings]
    s = F.greatest(*parts) if len(parts) > 1 else parts[0]
    scored = joined.select(*telemetry.columns, s.alias("score"),
                           *[F.col(f"median_{r}") for r in readings])
    return scored.where(F.col("score") > threshold)


def flag_unusual(telemetry: DataFrame, readings: list[str] | None = None,
                 threshold: float = DEFAULT_THRESHOLD, min_history: int = MIN_HISTORY) -> DataFrame:
    """Learn each device's profile from its history and return its unusual readings."""
    from telemetra.operators.rows import materialize

    readings = readings or ["data1", "data2"]
    profiles = materialize(learn_profiles(telemetry, readings))
    return score(telemetry, profiles, readings, threshold, min_history)
