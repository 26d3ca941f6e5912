"""Customer segments: k-means over recency, frequency and monetary value."""

from __future__ import annotations

import datetime as _dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.aggregates import rfm_features
from tillwise.operators.facts import fact_sales
from tillwise.sources.tables import stored

FEATURES = ["recency_days", "frequency", "monetary"]
#: Most grid cells that the centres are computed from.
MOST_CELLS = 20_000


def weighted_centres(points: np.ndarray, weights: np.ndarray, k: int, starts: int = 30, seed: int = 7) -> np.ndarray:
    """Centres of the best of ``starts`` runs of k-means on weighted points; fewer than ``k`` if fewer points differ."""
    points, inverse = np.unique(points, axis=0, return_inverse=True)
    weights = np.bincount(inverse.ravel(), weights)
    if len(points) <= k:
        return points
    random, best, least = np.random.default_rng(seed), points[:k], np.inf
    for _ in range(starts):
        centres = points[random.choice(len(points), 1, p=weights / weights.sum())]
        while len(centres) < k:  # further ones are drawn by their squared distance to the nearest so far
            pull = weights * ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            centres = np.vstack([centres, points[random.choice(len(points), p=pull / pull.sum())]])
        before, cost = np.inf, np.inf
        for _ in range(200):
            apart = ((points[:, None] - centres) ** 2).sum(axis=2)
            near = apart.argmin(axis=1)
            cost = (weights * apart.min(axis=1)).sum()
            if cost >= before * (1 - 1e-9):
                break
            before, sizes = cost, np.bincount(near, weights, minlength=k)
            sums = np.stack([np.bincount(near, weights * column, minlength=k) for column in points.T], axis=1)
            centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1e-300)[:, None], points[apart.min(axis=1).argmax()])
        if cost < least:
            best, least = centres, cost
    return best


def customer_segments(lines: DataFrame, before: _dt.date, k: int = 5) -> DataFrame:
    """Known customers in ``k`` segments, numbered from 1 by mean monetary value, highest first.

    Uses valid sales before ``before`` (UTC), from which recency counts.  Each
    feature enters as ``ln(1 + x)``, scaled to mean 0 and standard deviation 1.
    The centres come from the occupied cells of a grid over the scaled features,
    at most ``MOST_CELLS`` of them, weighted by their customers; every customer
    then joins the nearest centre.
    """
    start = _dt.datetime(before.year, before.month, before.day, tzinfo=_dt.timezone.utc)
    known = lines.where(F.col("customerid").isNotNull() & (F.col("invoicedate") < F.lit(start)))
    customers = stored(rfm_features(fact_sales(known), before), "customer-features")
    # An infinite value takes part as the greatest finite one.
    logs = {c: F.log1p(F.least(F.col(c).cast("double"), F.lit(1.7e308))) for c in FEATURES}
    spread = customers.agg(*(f(x).alias(f"{name}_{c}") for c, x in logs.items() for name, f in (("mean", F.avg), ("sd", F.stddev_pop)))).first()
    scaled = customers.select("*", F.array(*(
        (x - spread[f"mean_{c}"]) / spread[f"sd_{c}"] if (spread[f"sd_{c}"] or 0) > 1e-12 else F.lit(0.0) for c, x in logs.items())).alias("point"))

    width = 2.0**-12
    while True:
        cell = F.transform("point", lambda x: F.round(x / width))
        cells = scaled.groupBy(cell.alias("cell")).agg(F.count("*").alias("n"), *(F.avg(F.col("point")[i]).alias(f"x{i}") for i in range(len(FEATURES))))
        found = cells.limit(MOST_CELLS + 1).collect()
        if len(found) <= MOST_CELLS:
            break
        width *= 2
    if not found:
        return customers.withColumn("segment", F.lit(1))
    centres = weighted_centres(np.array([r[2:] for r in found]), np.array([r["n"] for r in found], float), k)
    apart = F.array(*(F.struct(sum((F.col("point")[j] - float(x)) ** 2 for j, x in enumerate(c)).alias("d"), F.lit(i).alias("group")) for i, c in enumerate(centres)))
    grouped = scaled.withColumn("group", F.array_min(apart)["group"])
    means = grouped.groupBy("group").agg(F.avg("monetary").alias("mean")).orderBy(F.desc("mean"), "group").collect()  # k rows
    number = F.create_map(*(F.lit(x) for i, r in enumerate(means, 1) for x in (r["group"], i)))
    return grouped.select(*customers.columns, number[F.col("group")].alias("segment"))
