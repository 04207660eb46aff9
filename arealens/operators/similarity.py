"""Areas with similar score profiles: exact nearest neighbours and k-means groups.

An area's profile is its vector of seven dimension scores (0-100).
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealens.operators.scoring import SCORE_COLUMNS
from arealens.session import materialise

# Grid cell width, in score points, of the neighbour search, and the dimensions it grids.
CELL_WIDTH = 10.0
GRID_DIMENSIONS = 3
# Factor by which cells widen for areas still short of neighbours.
CELL_GROWTH = 3
# Largest possible distance between two profiles: every score differs by 100.
MAX_DISTANCE = 100.0 * math.sqrt(len(SCORE_COLUMNS))


def profiles(scores: DataFrame) -> DataFrame:
    """(area_ord, area_code, v) with v the seven dimension scores in radar order."""
    return scores.select("area_ord", "area_code", F.array(*[F.col(c).cast("double") for c in SCORE_COLUMNS]).alias("v"))


def _distance(a: Column, b: Column) -> Column:
    return F.sqrt(
        F.aggregate(
            F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x
        )
    )


def _cells(v: Column, width: float) -> Column:
    return F.transform(F.slice(v, 1, GRID_DIMENSIONS), lambda x: F.floor(x / F.lit(width)))


def similar_areas(
    vectors: DataFrame, k: int = 5, width: float = CELL_WIDTH
) -> DataFrame:
    """For each area the ``k`` other areas with the nearest profiles, ties by list order.

    Exact search without comparing every pair: profiles are placed on a grid over the first
    three scores, and an area is compared only with those in its own and the neighbouring cells.
    Any profile within a cell's width lies there, so once an area has k neighbours within that
    distance its k nearest are known exactly. Areas still short of neighbours go on to a coarser
    grid, until its cells are as wide as the largest possible distance. Every round looks into 27 cells an area.
    """
    around = F.array(*[F.array(*map(F.lit, step)) for step in product((-1, 0, 1), repeat=GRID_DIMENSIONS)])
    pending = vectors.select("area_ord", "area_code", "v")
    found = []
    radius = width
    while True:
        last = radius >= MAX_DISTANCE
        points = vectors.select(
            F.col("area_ord").alias("n_ord"),
            F.col("area_code").alias("neighbour_code"),
            F.col("v").alias("n_v"),
            _cells(F.col("v"), radius).alias("n_cell"),
        )
        cell = _cells(F.col("v"), radius)
        probes = pending.select(
            "area_ord", "area_code", "v",
            F.explode(F.transform(around, lambda step: F.zip_with(cell, step, lambda c, o: c + o))).alias("n_cell"),
        )
        pairs = (
            probes.join(points, "n_cell")
            .where(F.col("n_ord") != F.col("area_ord"))
            .withColumn("distance", _distance(F.col("v"), F.col("n_v")))
            .where(F.col("distance") <= F.lit(radius))
        )
        per_area = Window.partitionBy("area_ord")
        kept = materialise(
            pairs.select(
                "area_ord", "area_code", "neighbour_code", "distance",
                F.count("*").over(per_area).alias("_n"),
                F.row_number().over(per_area.orderBy("distance", "n_ord")).cast("bigint").alias("position"),
            ).where(F.col("position") <= k)
        )
        if last:
            found.append(kept)
            break
        done = kept.where(F.col("_n") >= k)
        found.append(done)
        pending = materialise(pending.join(done.select("area_ord").distinct(), "area_ord", "left_anti"))
        radius *= CELL_GROWTH
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result.select("area_code", "position", "neighbour_code", "distance")


def _assign(vectors: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Nearest centre of every profile (ties to the smaller centre id)."""
    dist = [
        F.struct(_distance(F.col("v"), F.array(*[F.lit(x) for x in c])).alias("d"), F.lit(i).alias("i"))
        for i, c in enumerate(centres)
    ]
    return vectors.withColumn("cluster", F.least(*dist)["i"] if len(dist) > 1 else F.lit(0))


def _means(assigned: DataFrame, dims: int) -> dict[int, list[float]]:
    """Mean profile of each cluster's areas (distinct profiles weighted by their area count)."""
    rows = (
        assigned.groupBy("cluster")
        .agg(*[(F.sum(F.col("v")[i] * F.col("w")) / F.sum("w")).alias(f"m{i}") for i in range(dims)])
        .collect()
    )
    return {r["cluster"]: [r[f"m{i}"] for i in range(dims)] for r in rows}


def _farthest_first(distinct: DataFrame, k: int, dims: int) -> list[list[float]]:
    """k distinct starting centres: the first profile in list order, then repeatedly the
    profile farthest from the centres so far (ties by list order)."""
    first = distinct.orderBy("first_ord").first()
    centres = [list(first["v"])]
    while len(centres) < k:
        d = [_distance(F.col("v"), F.array(*[F.lit(x) for x in c])) for c in centres]
        nearest = F.least(*d) if len(d) > 1 else d[0]
        row = (
            distinct.withColumn("_d", nearest)
            .where(F.col("_d") > 0)
            .orderBy(F.col("_d").desc(), F.col("first_ord"))
            .first()
        )
        if row is None:
            break
        centres.append(list(row["v"]))
    return centres


def _kmeans_start(distinct: DataFrame, k: int, dims: int) -> list[list[float]]:
    """Starting centres from Spark ML's k-means (k-means|| seeding, Lloyd rounds, each
    distinct profile weighted by its number of areas); distinct centres are kept and any
    shortfall is filled farthest-first."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    points = distinct.select(array_to_vector("v").alias("features"), F.col("w").cast("double").alias("w"))
    model = KMeans(k=k, maxIter=50, tol=0.0, seed=7, weightCol="w").fit(points)
    centres: list[list[float]] = []
    for c in model.clusterCenters():
        c = [float(x) for x in c]
        if c not in centres:
            centres.append(c)
    if len(centres) < k:
        extra = _farthest_first(distinct, k, dims)
        for c in extra:
            if len(centres) >= k:
                break
            if c not in centres:
                centres.append(c)
    return centres


def cluster_areas(vectors: DataFrame, k: int = 8) -> DataFrame:
    """Group areas into at most ``k`` clusters of similar profiles (Lloyd's k-means).

    Work is on the distinct profiles, so equal profiles always share a cluster. Spark ML's
    k-means gives the starting centres; exact Lloyd rounds then continue until the centres
    stop moving, re-seeding a cluster left empty with the profile farthest from its centre,
    so min(k, distinct profiles) clusters exist, every area's centre is the mean of its
    areas, and no other centre is nearer. Only the k centres pass through the driver.
    """
    dims = len(SCORE_COLUMNS)
    distinct = materialise(vectors.groupBy("v").agg(F.count("*").alias("w"), F.min("area_ord").alias("first_ord")))
    n_distinct = distinct.count()
    if n_distinct == 0:
        return vectors.select("area_code", F.lit(0).cast("int").alias("cluster")).limit(0)
    centres = _kmeans_start(distinct, min(k, n_distinct), dims)
    while True:
        assigned = _assign(distinct, centres)
        means = _means(assigned, dims)
        empty = [i for i in range(len(centres)) if i not in means]
        if empty:
            far = (
                assigned.withColumn(
                    "_d",
                    F.element_at(
                        F.array(*[_distance(F.col("v"), F.array(*[F.lit(x) for x in c])) for c in centres]),
                        F.col("cluster") + 1,
                    ),
                )
                .orderBy(F.col("_d").desc(), "first_ord")
                .first()
            )
            new = [means.get(i, centres[i]) for i in range(len(centres))]
            new[empty[0]] = list(far["v"])
        else:
            new = [means[i] for i in range(len(centres))]
        if all(max(abs(a - b) for a, b in zip(c0, c1)) <= 1e-9 for c0, c1 in zip(centres, new)):
            centres = new
            break
        centres = new
    final = _assign(distinct, centres).select("v", "cluster")
    return vectors.join(final, "v").select("area_code", F.col("cluster").cast("int"))
