"""Groups of companies whose published ratios are alike."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.comparison import place_amounts, ratio_values
from ledgerloom.session import saved

#: Means have settled when no score of theirs moves by more than this.
SETTLED = 1e-9

# The grouping functions travel to the Python workers with the task itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ratio_profiles(facts: DataFrame) -> DataFrame:
    """Per basis and company, its score for every ratio label in code-point order.

    A score is the share of the other companies that report a smaller mean
    over all periods, equal ones counting half. It is 0.5 where the company
    lacks the label or is alone with it, so a label that a basis doesn't
    have moves none of its companies.
    """
    means = ratio_values(facts).groupBy("basis", "label", "company").agg(F.avg("amount").alias("amount"))
    others = F.nullif(F.col("peers") - 1, F.lit(0))
    smaller = F.col("peers") - F.col("before") - F.col("n") + (F.col("n") - 1) / 2
    scores = place_amounts(means, ["basis", "label"]).withColumn("score", F.coalesce(smaller / others, F.lit(0.5)))
    rows = means.join(scores.select("basis", "label", "amount", "score"), ["basis", "label", "amount"])
    rows = saved(rows.select("basis", "company", "label", F.col("score").cast("double")), "ratio-scores")
    labels = rows.agg(F.array_sort(F.collect_set("label")).alias("labels")).scalar()
    known = rows.groupBy("basis", "company").agg(F.map_from_entries(F.collect_list(F.struct("label", "score"))).alias("known"))
    profile = F.transform("labels", lambda label: F.coalesce(F.col("known")[label], F.lit(0.5)))
    return known.withColumn("labels", labels).select("basis", "company", profile.alias("profile"))


def distances(points: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Squared distance of each point, in rows, to each mean, in columns."""
    return np.stack([((points - mean) ** 2).sum(axis=1) for mean in means], axis=1)


def first_means(points: np.ndarray, k: int, tries: int = 10) -> np.ndarray:
    """Means of the best of several groupings into ``k`` groups, or one for each distinct point if there are fewer."""
    points = points[np.lexsort(points.T)]  # so that the order of the rows changes nothing
    draw, best = np.random.default_rng(0), (np.inf, points[:1])
    for _ in range(tries):
        means = points[draw.integers(len(points))][None]
        while len(means) < k and (far := distances(points, means).min(axis=1)).any():
            means = np.vstack([means, points[draw.choice(len(points), p=far / far.sum())]])
        while True:
            far = distances(points, means)
            group, left = far.argmin(axis=1), far.min(axis=1)
            moved = np.stack([points[group == g].mean(axis=0) if (group == g).any() else points[left.argmax()] for g in range(len(means))])
            if np.abs(moved - means).max() <= SETTLED:
                break
            means = moved
        best = min(best, (left.sum(), means), key=lambda found: found[0])
    return best[1]


def assign(profiles: DataFrame, means: dict[str, np.ndarray]) -> DataFrame:
    """Each company with the number of the nearest mean of its basis, from 1, and the distance to it."""

    def nearest(batches):
        for batch in batches:
            for basis, rows in batch.groupby("basis"):
                far = distances(np.stack(rows["profile"].to_list()), means[basis])
                yield pd.DataFrame(rows.assign(group_no=far.argmin(axis=1) + 1, distance=np.sqrt(far.min(axis=1))))

    return profiles.mapInPandas(nearest, "basis string, company string, profile array<double>, group_no int, distance double")


def peer_groups(facts: DataFrame, k: int = 8, sample: int = 10_000) -> DataFrame:
    """Every company's group among the ``k`` of its basis, the group's size and the distance to its mean profile.

    A start is found on at most ``sample`` companies of a basis, picked by a
    hash of their name. All companies are then dealt to the nearest mean, and
    means taken anew from all, until they settle: nobody is then nearer to
    another group. Only means reach the driver, and that sample.
    """
    profiles = saved(ratio_profiles(facts), "ratio-profiles")
    means = {}
    for (basis,) in profiles.select("basis").distinct().collect():
        some = profiles.where(F.col("basis") == basis).orderBy(F.xxhash64("company"), "company").limit(sample)
        means[basis] = first_means(np.array([r.profile for r in some.select("profile").collect()]), k)
    settled = not means
    while not settled:
        dealt = assign(profiles, means)
        scores = dealt.select("basis", "group_no", F.posexplode("profile").alias("place", "score"))
        moved = {basis: np.full_like(old, np.nan) for basis, old in means.items()}
        for r in scores.groupBy("basis", "group_no", "place").agg(F.avg("score").alias("score")).collect():
            moved[r.basis][r.group_no - 1, r.place] = r.score
        for basis, new in moved.items():
            lost = np.flatnonzero(np.isnan(new).any(axis=1))
            if len(lost):  # a group that lost all its companies starts again at those furthest from their means
                furthest = dealt.where(F.col("basis") == basis).groupBy("profile").agg(F.max("distance").alias("distance"))
                rows = furthest.orderBy(F.desc("distance"), "profile").limit(len(lost)).collect()
                new[lost] = [r.profile for r in rows]
        settled = all(np.abs(moved[basis] - old).max() <= SETTLED for basis, old in means.items())
        means = moved
    dealt = assign(profiles, means)
    sizes = dealt.groupBy("basis", "group_no").agg(F.count("*").cast("int").alias("companies"))
    return dealt.join(F.broadcast(sizes), ["basis", "group_no"]).select("basis", "company", "group_no", "companies", "distance")
