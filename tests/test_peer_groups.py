"""Peer groups against profiles and distances worked out in plain Python."""

from __future__ import annotations

import datetime
import math
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from folders import data_dir
from test_outliers_and_layouts import ratios

from ledgerloom import jobs
from ledgerloom.schemas import SAVED_FACTS


def profiles(values):
    """Each company's scores by basis and company, label by label."""
    amounts = defaultdict(list)
    for (company, basis, _, label), amount in values.items():
        amounts[basis, label, company].append(Fraction(amount))
    means = defaultdict(dict)
    for (basis, label, company), found in amounts.items():
        means[basis, label][company] = sum(found) / len(found)
    out = defaultdict(list)
    for basis, company in {(b, c) for b, _, c in amounts}:
        for label in sorted(lb for b, lb in means if b == basis):
            known = means[basis, label]
            others = [v for c, v in known.items() if c != company]
            score = 0.5
            if company in known and others:
                score = sum(1 if v < known[company] else 0.5 * (v == known[company]) for v in others) / len(others)
            out[basis, company].append(score)
    return out


def check_groups(rows, values, k):
    expected = profiles(values)
    assert len(rows) == len(expected) and {(r.basis, r.company) for r in rows} == set(expected)
    for basis in {r.basis for r in rows}:
        groups = defaultdict(list)
        for r in rows:
            if r.basis == basis:
                groups[r.group_no].append(expected[basis, r.company])
        assert sorted(groups) == list(range(1, 1 + min(k, len({tuple(p) for g in groups.values() for p in g}))))
        means = {g: [sum(x) / len(x) for x in zip(*found)] for g, found in groups.items()}
        for r in (r for r in rows if r.basis == basis):
            own = math.dist(expected[basis, r.company], means[r.group_no])
            assert r.companies == len(groups[r.group_no]) and r.distance == pytest.approx(own, abs=1e-6)
            assert all(own <= math.dist(expected[basis, r.company], mean) + 1e-6 for mean in means.values())


@pytest.mark.parametrize("folder,k", [("sf0.1", 8), ("sf0.01", 3), ("odd", 8)])
def test_nobody_is_nearer_to_another_group(spark, folder, k):
    root = data_dir(folder)
    check_groups(jobs.peer_groups(spark, root, k).collect(), ratios(spark, root), k)


def test_planted_groups_are_found(spark, tmp_path):
    draw, rows = random.Random(1), []
    for c in range(120):  # made-up companies of three kinds, each high in other ratios
        for line in range(1, 10):
            amount = Decimal(str(round(draw.random() + 5 * (line % 3 == c % 3), 4)))
            row = (f"c{c}", "standalone", "ratios", 1, f"ratio {line}", 1, line, 0, "Mar 24", None, amount, False, datetime.datetime(2025, 1, 1))
            rows.append(row)
    draw.shuffle(rows)
    spark.createDataFrame(rows, SAVED_FACTS).write.parquet(str(tmp_path / "saved_facts.parquet"))
    found = {r.company: r.group_no for r in jobs.peer_groups(spark, str(tmp_path), 3).collect()}
    assert len({(int(c[1:]) % 3, g) for c, g in found.items()}) == 3 == len(set(found.values()))
    spark.createDataFrame([], SAVED_FACTS).write.parquet(str(tmp_path / "none/saved_facts.parquet"))
    assert jobs.peer_groups(spark, str(tmp_path / "none")).count() == 0
