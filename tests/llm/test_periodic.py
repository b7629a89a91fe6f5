"""Periodic runs against a plain search of every period."""

from __future__ import annotations

import random

from telemetra.llm.periodic import collapse_runs, run_summaries


def runs_by_period(words, least=12):
    """Start, length and period of every run, from comparing the words with themselves at each distance."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for place, equal in enumerate(same):
            if equal:
                continue
            length = place - start + period
            run, start = (start, length, period), place + 1
            inside = words[run[0] : run[0] + length]
            shorter = any(inside[q:] == inside[:-q] for q in range(1, period))
            if length >= max(least, 2 * period) and not shorter:
                found.append(run)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force(table):
    chance = random.Random(3)
    texts = [" ".join(chance.choice("abc"[: chance.choice([1, 2, 2, 3])]) for _ in range(chance.choice([5, 12, 30, 80])))
             for _ in range(300)]
    block = [chance.choice("abcdef") for _ in range(9)]
    texts += [" ".join(block * n + ["z"] + block * 3) for n in range(1, 6)]
    for row in collapse_runs(table(enumerate(texts))).collect():
        words = texts[row.doc_id].split()
        runs = runs_by_period(words)
        assert [tuple(run) for run in row.runs] == runs, row
        repeats = {n for start, length, period in runs for n in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for n, w in enumerate(words) if n not in repeats)


def test_odd_texts_have_defined_runs(table):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "é é\xa0é"), (5, "a\x0b" * 50000), (6, "b " * 12), (6, "b " * 12),
            (None, "c " * 11), (7, "a b c d e f " * 2)]
    odd = table(rows)
    found = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(odd).collect()]
    assert sorted(found, key=str) == sorted([
        (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 2, [], "é é\xa0é"), (5, 50000, [(0, 50000, 1)], "a"),
        (6, 12, [(0, 12, 1)], "b"), (6, 12, [(0, 12, 1)], "b"), (None, 11, [], "c " * 10 + "c"),
        (7, 12, [(0, 12, 6)], "a b c d e f")], key=str)
    assert collapse_runs(odd.where("false")).count() == 0
    kept = collapse_runs(odd.selectExpr("*", "1 as runs", "2 as _text", "3 as start"))
    assert {"_text", "start", "lang"} <= set(kept.columns) and kept.dtypes[-2][1].startswith("array")


def test_summary_names_the_longest_run(table):
    row = run_summaries(table([(1, "x " * 13 + "a b c d e " * 3)])).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 13, 15, 5, 3000)
    assert run_summaries(table([(1, "x")])).first()["length"] is None
