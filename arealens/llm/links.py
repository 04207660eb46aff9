"""Connected components of a link table, computed as joins and never on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.llm.stages import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id of ``links`` (a, b): the smallest id it reaches.

    Distributed union-find: each round hooks every tree under the smallest label next to it
    and then halves the paths, so the number of rounds grows with the logarithm of the longest
    chain. A hub with very many links is aggregated before it is shuffled.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.filter("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low")).select(
        "id", F.least("id", "low").alias("component")), "labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        seen = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("low"))
        hooks = seen.groupBy(F.col("component").alias("root")).agg(F.min("low").alias("hook"))
        hooked = seen.join(hooks, seen.component == hooks.root).select(
            "id", "component", F.least("low", "hook").alias("low")
        )
        hooked = stored(hooked, "labels")
        jump = hooked.select(F.col("id").alias("root"), F.col("low").alias("next"))
        after = stored(
            hooked.join(jump, hooked.low == jump.root).select(
                "id", F.col("component").alias("before"), F.least("low", "next").alias("component")
            ),
            "labels",
        )
        labels = after.select("id", "component")
        if after.filter("component <> before").isEmpty():
            return labels
