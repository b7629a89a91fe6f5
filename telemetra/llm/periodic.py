"""Periodic runs of words: passages that repeat themselves without a break.

A run is a stretch of words that equals itself shifted by its period, at least twice
as long as the period, which no neighbouring word extends. All runs of a text come
from its sorted suffixes. Neighbours in that order are united from the longest common
beginning (LCP) to the shortest, so each class holds the places whose next words agree
for at least that many words. Where two places become neighbours in a class and lie no
further apart than their LCP, the words between them repeat: a run starts at the first
one. Shorter periods make places neighbours earlier, so the period found is the least.

A run of 12 words has two places with 6 equal words at least. Texts without such
places, which are most, have no run and are not sorted.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.batches import add_columns
from telemetra.llm.words import VISIBLE, hashed_words, mix, text_blocks

LEAST_WORDS = 12
RUNS = "array<struct<start:int,length:int,period:int>>"
STEP = np.uint64(0x9E3779B97F4A7C15)


def repeating_texts(words: np.ndarray, before: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the texts in which some ``size`` consecutive words occur twice.

    ``before`` counts the words before each text, and all of them at its end.
    """
    text = np.repeat(np.arange(len(before) - 1), np.diff(before))
    place = np.flatnonzero(np.arange(len(words)) + size <= before[1:][text])
    window = text[place].astype(np.uint64)
    for n in range(size):
        window = mix(window * STEP + words[place + n])
    order = np.argsort(window)
    return np.unique(text[place[order[1:]]][window[order[1:]] == window[order[:-1]]])


def neighbouring_suffixes(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of the words that follow, and for each but the last the LCP with the next.

    Suffixes end with their text and only agree with those of the same text.
    """
    count = len(words)
    stop = np.searchsorted(text, text, "right")
    rank = np.unique(mix(words + text.astype(np.uint64) * STEP), return_inverse=True)[1]
    ranks, span = [rank.astype(np.int32)], 1
    while rank.max(initial=0) + 1 < count:
        after = np.arange(count) + span
        following = np.where(after < stop, rank[np.minimum(after, count - 1)] + 1, 0)
        rank = np.unique(rank * (count + 1) + following, return_inverse=True)[1]
        ranks.append(rank.astype(np.int32))
        span *= 2
    order = np.argsort(rank)
    one, other = order[:-1], order[1:]
    shared = np.zeros(max(count - 1, 0), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        here, there = one + shared, other + shared
        inside = np.maximum(here + (1 << level), there + (1 << level)) <= np.minimum(stop[one], stop[other])
        same = ranks[level][np.minimum(here, count - 1)] == ranks[level][np.minimum(there, count - 1)]
        shared += (inside & same) << level
    return order, shared


def find_runs(words: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of at least ``least`` words, by start and period.

    ``text`` has the number of the text that each word belongs to, in rising order.
    """
    order, shared = neighbouring_suffixes(words, text)
    joined = np.flatnonzero(shared >= (least + 1) // 2)
    joined = joined[np.argsort(-shared[joined], kind="stable")]
    leader: dict[int, int] = {}
    places: dict[int, list[int]] = {}
    runs = []

    def find(place: int) -> int:
        top = place
        while (above := leader.setdefault(top, top)) != top:
            top = above
        while place != top:
            leader[place], place = top, leader[place]
        return top

    for one, other, common in zip(order[joined].tolist(), order[joined + 1].tolist(), shared[joined].tolist()):
        one, other = find(one), find(other)
        large, small = places.pop(one, [one]), places.pop(other, [other])
        if len(large) < len(small):
            one, other, large, small = other, one, small, large
        leader[other], places[one] = one, large
        added = set(small)
        for place in small:
            insort(large, place)
        for place in small:
            at = bisect_left(large, place)
            for first, second in ((at - 1, at), (at, at + 1)):
                if first < 0 or second == len(large) or large[first] in added and large[second] in added:
                    continue
                start, again = large[first], large[second]
                period = again - start
                if period <= common and period + common >= least and (
                        start == 0 or text[start - 1] != text[start] or words[start - 1] != words[again - 1]):
                    runs.append((start, period + common, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(text: str | None, runs: list[dict]) -> str:
    """The text's words, joined by one space, without those that repeat the first period of a run."""
    words = (text or "").encode().split()
    if runs:
        kept = np.ones(len(words), bool)
        for run in runs:
            kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
        words = [words[n] for n in np.flatnonzero(kept)]
    return b" ".join(words).decode()


def collapse_runs(documents: DataFrame, text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """``documents`` with n_words, ``runs`` (by start, then period) and ``collapsed``, the text with each run cut to one period.

    Words are runs of anything but ASCII white space. Runs count words from 0 and have at
    least ``least`` of them. A null or empty text has no words, no runs and an empty collapsed
    text. Texts are read whole, however long. Repeated rows are treated alike, and an empty
    table gives an empty one. Input columns named n_words, runs or collapsed are replaced; all
    others are kept.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column(text)
        counts, found = np.zeros(len(texts), np.int64), [[] for _ in range(len(texts))]
        for row, data, bounds in text_blocks(texts):
            words, _, before = hashed_words(data, bounds, VISIBLE)
            counts[row : row + len(before) - 1] = np.diff(before)
            chosen = repeating_texts(words, before, (least + 1) // 2)
            sizes = np.diff(before)[chosen]
            first = np.concatenate([[0], np.cumsum(sizes)])
            inside = np.concatenate([np.arange(before[n], before[n + 1]) for n in chosen]) if len(chosen) else []
            if len(inside):
                owner = np.repeat(np.arange(len(chosen)), sizes)
                for start, length, period in find_runs(words[inside], owner, least):
                    own = owner[start]
                    found[row + chosen[own]].append(
                        {"start": int(start - first[own]), "length": length, "period": period})
        short = [collapsed(value.as_py(), runs) for value, runs in zip(texts, found)]
        fields = pa.struct([(name, pa.int32()) for name in ("start", "length", "period")])
        return [pa.array(counts), pa.array(found, pa.list_(fields)), pa.array(short, pa.string())]

    return add_columns(documents, f"n_words long, runs {RUNS}, collapsed string", compute)


def run_summaries(documents: DataFrame) -> DataFrame:
    """For each document its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(documents.select("doc_id", "text"))
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    listed = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).cast("long").alias("start"),
        F.col("_longest.length").cast("long").alias("length"),
        (-F.col("_longest.period")).cast("long").alias("period"),
        F.expr("1000L * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words")
