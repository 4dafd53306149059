"""Incremental-load rules against brute-force Python over small rows,
including NULL channels, NULL dates, repeated rows and empty stored tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

from adloom.operators.marks import partition_count_diff, rows_after_channel_mark, rows_after_table_mark

SCHEMA = "report_type string, channel_id string, date date, v long"


def _rows(rng: random.Random, n: int):
    days = [dt.date(2025, 1, d) for d in range(1, 8)] + [None]
    return [(rng.choice(["a", "b", "c"]), rng.choice(["x", "y", None]), rng.choice(days), rng.randrange(3))
            for _ in range(n)]


def _key(r):
    return tuple((x is None, x) for x in r)


def _after_channel(incoming, stored):
    marks = {}
    for t, ch, d, _ in stored:
        if d is not None:
            marks[(t, ch)] = max(d, marks.get((t, ch), d))
    has_rows = {(t, ch) for t, ch, _, _ in stored}
    out = []
    for r in incoming:
        t, ch, d, _ = r
        if (t, ch) not in has_rows or (t, ch) not in marks:
            out.append(r)
        elif d is not None and d > marks[(t, ch)]:
            out.append(r)
    return out


def _after_table(incoming, stored):
    marks = {}
    for t, _, d, _ in stored:
        if d is not None:
            marks[t] = max(d, marks.get(t, d))
    return [r for r in incoming if r[0] in marks and r[2] is not None and r[2] > marks[r[0]]]


def test_rows_after_marks_match_brute_force(spark):
    rng = random.Random(11)
    for n_in, n_st in itertools.product([0, 1, 40], [0, 1, 30]):
        incoming, stored = _rows(rng, n_in), _rows(rng, n_st)
        inc = spark.createDataFrame(incoming, SCHEMA)
        st = spark.createDataFrame(stored, SCHEMA)
        got = sorted((tuple(r) for r in rows_after_channel_mark(inc, st).collect()), key=_key)
        assert got == sorted(_after_channel(incoming, stored), key=_key)
        dated = [r for r in incoming if r[2] is not None]
        inc_dated = spark.createDataFrame(dated, SCHEMA)
        got = sorted((tuple(r) for r in rows_after_channel_mark(inc_dated, st, all_dated=True).collect()), key=_key)
        assert got == sorted(_after_channel(dated, stored), key=_key)
        got = sorted((tuple(r) for r in rows_after_table_mark(inc, st).collect()), key=_key)
        assert got == sorted(_after_table(incoming, stored), key=_key)


def test_channel_mark_older_than_the_delivery(spark):
    # Channel x's mark lies before every incoming date; y has a newer mark;
    # z has none. The undated row of x must still be dropped.
    d = dt.date
    stored = [("a", "x", d(2025, 1, 1), 0), ("a", "y", d(2025, 1, 9), 0), ("a", "y", None, 0)]
    for incoming in ([("a", "x", d(2025, 1, 5), 1), ("a", "y", d(2025, 1, 5), 2), ("a", "y", d(2025, 1, 10), 3),
                      ("a", "z", d(2025, 1, 6), 4)],
                     [("a", "x", d(2025, 1, 5), 1), ("a", "x", None, 5), ("a", "z", None, 6)]):
        inc = spark.createDataFrame(incoming, SCHEMA)
        st = spark.createDataFrame(stored, SCHEMA)
        got = sorted((tuple(r) for r in rows_after_channel_mark(inc, st).collect()), key=_key)
        assert got == sorted(_after_channel(incoming, stored), key=_key)


def test_empty_stored_table_loads_nothing_by_table_and_everything_by_channel(spark):
    incoming = [("a", "x", dt.date(2025, 1, 2), 1), ("a", "x", dt.date(2025, 1, 2), 1)]
    inc = spark.createDataFrame(incoming, SCHEMA)
    st = spark.createDataFrame([], SCHEMA)
    assert rows_after_table_mark(inc, st).count() == 0
    assert rows_after_channel_mark(inc, st).count() == 2


def test_partition_count_diff_matches_brute_force(spark):
    rng = random.Random(12)
    incoming, stored = _rows(rng, 60), _rows(rng, 45)
    inc = spark.createDataFrame(incoming, SCHEMA)
    st = spark.createDataFrame(stored, SCHEMA)
    got = {(r.date, r.channel_id): (r.stored_rows, r.incoming_rows, r.action)
           for r in partition_count_diff(inc, st).collect()}
    in_counts = Counter((d, ch) for _, ch, d, _ in incoming)
    st_counts = Counter((d, ch) for _, ch, d, _ in stored)
    expected = {k: (st_counts.get(k, 0), n, "skip" if st_counts.get(k, 0) == n else "replace")
                for k, n in in_counts.items()}
    assert got == expected
    nothing_stored = partition_count_diff(inc, None).collect()
    assert {r.action for r in nothing_stored} == {"replace"}
    assert {r.stored_rows for r in nothing_stored} == {0}
