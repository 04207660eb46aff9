"""Queries over area score profiles: similar areas and clusters of areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealens.operators import scoring as score_ops
from arealens.operators import similarity as ops
from arealens.plans.scoring import area_features
from arealens.session import materialise


def _profiles(spark: SparkSession, root: str) -> DataFrame:
    scores = score_ops.score_areas(area_features(spark, root))
    return materialise(ops.profiles(scores))


def similar_areas(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each area the five other areas with the closest seven dimension scores."""
    return ops.similar_areas(_profiles(spark, root), k)


def cluster_areas(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Areas grouped into at most k clusters of similar score profiles."""
    return ops.cluster_areas(_profiles(spark, root), k)
