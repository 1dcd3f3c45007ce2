"""Statements through time and their refreshed store, against plain Python, with jobs stopped on the way."""

from __future__ import annotations

import datetime
from collections import Counter

import brute_force as B
import pyarrow.parquet as pq
import pytest
from compare import norm
from folders import data_dir
from pyspark.sql import types as T

from ledgerloom import jobs
from ledgerloom.plans import history
from ledgerloom.schemas import K


def rows_of(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def expected(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def stored(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_revisions_match_plain_build(spark, folder):
    root = data_dir(folder)
    want = B.statement_revisions(stored(root, "statement_rows"), stored(root, "anchors"))
    assert any(r[-1] for r in want)
    assert rows_of(jobs.statement_revisions(spark, root)) == expected(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_statements_of_a_date_match_a_build_from_earlier_fetches(spark, folder):
    root = data_dir(folder)
    rows, anchors = stored(root, "statement_rows"), stored(root, "anchors")
    dates = [d for d in history.DATES for _ in range(2)]
    want = []
    for date in history.DATES:
        early = [r for r in rows if r["fetched_at"].replace(tzinfo=datetime.UTC) <= date]
        want += [(date, *r) for r in B.build_statements(early, anchors)]
    assert len({r[0] for r in want}) > 1
    assert rows_of(jobs.statements_as_of(spark, root, dates)) == expected(want)
    assert jobs.statements_as_of(spark, root, []).count() == 0


def refreshed(root: str) -> list[tuple]:
    """What the saved statements are after a refresh, built in plain Python."""
    rows, saved = stored(root, "statement_rows"), stored(root, "saved_facts")
    key = lambda r: tuple(r[c] for c in K)
    fetched, before = {}, {}
    for r in rows:
        fetched[key(r)] = max(r["fetched_at"], fetched.get(key(r), r["fetched_at"]))
    for r in saved:
        before[key(r)] = max(r["saved_at"], before.get(key(r), r["saved_at"]))
    built = [r for r in B.build_statements(rows, stored(root, "anchors")) if r[:3] not in before or fetched[r[:3]] > before[r[:3]]]
    new = {r[:3] for r in built}
    return [tuple(r.values()) for r in saved if key(r) not in new] + [(*r, fetched[r[:3]]) for r in built]


SMALL = T.StructType([T.StructField("id", T.LongType()), T.StructField("value", T.StringType())])
