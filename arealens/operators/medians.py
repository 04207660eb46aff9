"""Exact medians per group in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_stats(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, median, mean, n, n_rows): exact figures of the non-null values of each group.

    Equal values are counted before they move. A running total over the ordered values then tells which
    of them hold the middle ranks. Spark sorts and spills the rows of a large group, so unlike the built-in
    ``median`` no task keeps a group's values in memory. ``n_rows`` also counts rows with a null value;
    a group of such rows alone has a null median and mean.
    """
    counted = rows.groupBy(*keys, F.col(value).alias("value")).agg(
        F.count(value).alias("copies"), F.count("*").alias("n_rows")
    )
    group = Window.partitionBy(*keys)
    so_far = group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumns({"last": F.sum("copies").over(so_far), "n": F.sum("copies").over(group)})

    def at_rank(rank: str):
        return F.max(F.when(F.expr(f"{rank} > last - copies and {rank} <= last"), F.col("value").cast("double")))

    return ranked.groupBy(*keys).agg(
        ((at_rank("(n + 1) div 2") + at_rank("n div 2 + 1")) / 2).alias("median"),
        F.try_divide(F.sum(F.col("value").cast("double") * F.col("copies")), F.sum("copies")).alias("mean"),
        F.sum("copies").alias("n"),
        F.sum("n_rows").alias("n_rows"),
    )
