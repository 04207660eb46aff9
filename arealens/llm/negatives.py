"""Hard negatives for training embeddings, found exactly with the help of segment summaries.

Every vector is cut into segments, and each segment's mean and deviation are stored with it. The
product of two segments lies within the product of their deviations around the product of their means,
which bounds a score from a few numbers. Rows that a bound rules out for all anchors at hand are dropped; finer
segments rule out more, and only what is left is scored in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealens.llm.stages import stored

SEGMENTS = (1, 4, 16)
BLOCK = 16_384
PIECE = 4096
ANCHORS_AT_ONCE = 64
GROWTH = 32
FAR = 1 << 62


def summaries(vectors: np.ndarray) -> np.ndarray:
    """For each level of ``SEGMENTS``, the segments' means, then their deviations, each scaled by its length's root.

    Scaled so, the summed products of two vectors' means, plus or minus those of their deviations, bound
    their inner product. A short vector has as many segments as components.
    """
    parts = []
    for count in SEGMENTS:
        starts = np.unique(np.arange(count) * vectors.shape[1] // count)
        lengths = np.diff(np.append(starts, vectors.shape[1]))
        means = np.add.reduceat(vectors, starts, axis=1) / lengths
        rest = vectors - np.repeat(means, lengths, axis=1)
        parts += [means * np.sqrt(lengths), np.sqrt(np.add.reduceat(rest * rest, starts, axis=1))]
    return np.hstack(parts)


def _rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.array([len(v) for v in batch.column("vector")], dtype=np.int64)
        for size in np.unique(sizes):
            part = batch.take(pa.array(np.flatnonzero(sizes == size)))
            found = summaries(_rows(part.column("vector")).astype(np.float64))
            lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "summary"])


class _Side:
    """One side of a comparison as arrays, its rows all of one length."""

    def __init__(self, table: pa.Table):
        self.ids = table.column("id").to_numpy()
        self.vectors = _rows(table.column("vector"))
        self.summary = _rows(table.column("summary"))
        self.largest = float(np.abs(self.vectors.astype(np.float64)).max())
        self.norms = np.hypot(self.summary[:, 0], self.summary[:, 1])


def _possible(anchors: _Side, mine: np.ndarray, rows: _Side, cols: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Those of ``cols`` whose bounds let them score between ``low`` and ``high`` with one of ``mine``."""
    at = 0
    for count in SEGMENTS:
        width = min(count, rows.vectors.shape[1])
        means, spread = slice(at, at + width), slice(at + width, at + 2 * width)
        at += 2 * width
        middle = anchors.summary[mine, means] @ rows.summary[cols, means].T
        around = anchors.summary[mine, spread] @ rows.summary[cols, spread].T
        around += 0.5 + 1e-12 * anchors.norms[mine][:, None] * rows.norms[cols]
        cols = cols[((middle + around >= low[:, None]) & (middle - around <= high[:, None])).any(axis=0)]
    return cols


def _scores(anchors: _Side, mine: np.ndarray, rows: _Side, cols: np.ndarray) -> np.ndarray:
    """Exact whole-number inner products, by way of floats where these can't round."""
    a, b = anchors.vectors[mine], rows.vectors[cols]
    if anchors.largest * rows.largest * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _first(anchor: np.ndarray, ids: np.ndarray, scores: np.ndarray, keep: int) -> np.ndarray:
    """Places of each anchor's first ``keep`` rows, by descending score and ascending id."""
    order = np.lexsort((ids, -scores, anchor))
    sorted_anchor = anchor[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_anchor, sorted_anchor) < keep]


def _searcher(same_label: bool, keep: int):
    """Find, for each anchor's searches, the first ``keep`` rows of a block within the search's scores."""

    def block(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        sizes_a, sizes_b = (np.array([len(v) for v in t.column("vector")], dtype=np.int64) for t in (left, right))
        for size in np.intersect1d(sizes_a, sizes_b):
            part = left.take(np.flatnonzero(sizes_a == size))
            other = right.take(np.flatnonzero(sizes_b == size))
            found += one_length(part, other)
        columns = zip(*found, strict=True) if found else [[np.zeros(0, np.int64)]] * 4
        return pa.table(dict(zip(("anchor", "search", "id", "score"), map(np.concatenate, columns), strict=True)))

    def one_length(left: pa.Table, right: pa.Table) -> Iterator[tuple]:
        anchors, rows = _Side(left), _Side(right)
        codes = pa.concat_arrays([*left.column("label").chunks, *right.column("label").chunks]).dictionary_encode().indices.to_numpy()
        label_a, label_b = codes[: len(left)], codes[len(left) :]
        searches = left.column("searches").to_pylist()
        for label in np.unique(label_a):
            group = np.flatnonzero(label_a == label)
            eligible = np.flatnonzero((label_b == label) == same_label)
            for start in range(0, len(group), ANCHORS_AT_ONCE):
                mine = group[start : start + ANCHORS_AT_ONCE]
                yield from some_anchors(anchors, mine, [searches[i] for i in mine], rows, eligible)

    def some_anchors(anchors: _Side, mine: np.ndarray, searches: list, rows: _Side, eligible: np.ndarray) -> Iterator[tuple]:
        width = max(map(len, searches))
        names, low, high = (np.full((len(mine), width), fill, dtype=np.int64) for fill in (0, FAR, -FAR))
        for i, wanted in enumerate(searches):
            for k, search in enumerate(wanted):
                names[i, k], low[i, k], high[i, k] = search["search"], search["low"], search["high"]
        kept = [[] for _ in range(width)]
        for start in range(0, len(eligible), PIECE):
            cols = _possible(anchors, mine, rows, eligible[start : start + PIECE], low.min(axis=1), high.max(axis=1))
            if not len(cols):
                continue
            scores = _scores(anchors, mine, rows, cols)
            others = anchors.ids[mine][:, None] != rows.ids[cols]
            for k in range(width):
                fits = others & (scores >= low[:, k, None]) & (scores <= high[:, k, None])
                if len(cols) >= keep:
                    last = np.partition(np.where(fits, scores, -FAR), len(cols) - keep, axis=1)[:, len(cols) - keep]
                    low[:, k] = np.maximum(low[:, k], last)
                    fits &= scores >= last[:, None]
                i, j = np.nonzero(fits)
                first = _first(i, rows.ids[cols[j]], scores[i, j], keep)
                kept[k].append((i[first], rows.ids[cols[j[first]]], scores[i[first], j[first]]))
        for k, parts in enumerate(kept):
            if parts:
                i, ids, scores = map(np.concatenate, zip(*parts, strict=True))
                first = _first(i, ids, scores, keep)
                yield anchors.ids[mine[i[first]]], names[i[first], k], ids[first], scores[first]

    return block


def _each(first: int, end: int) -> Column:
    """A row for every number of a block from ``first`` on, before ``end``."""
    return F.explode(F.sequence(F.lit(first).cast("long"), F.lit(end - 1).cast("long")))


def _best(anchors: DataFrame, searches: DataFrame, rows: DataFrame, row_blocks: int, same_label: bool, keep: int) -> DataFrame:
    """(anchor, search, id, score, rank): the first ``keep`` rows for every search (anchor, search, low, high).

    Anchors and rows meet block by block, each pair of blocks a group of bounded size. The first look takes a few
    blocks of rows; what it finds raises the searches' lower ends, so that the next, ``GROWTH`` times as wide, returns little.
    """
    anchor_blocks = max(1, math.ceil(anchors.count() / BLOCK))
    order = Window.partitionBy("anchor", "search").orderBy(F.col("score").desc(), "id")
    done, upto, found = 0, min(row_blocks, rows.sparkSession.sparkContext.defaultParallelism), None
    while done < row_blocks:
        wanted = searches.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("search", "low", "high")).alias("searches"))
        asking = anchors.join(wanted, "id").select(
            *[F.col(c).alias(c) for c in ("id", "label", "vector", "summary", "searches")],
            F.pmod(F.xxhash64("id"), F.lit(anchor_blocks)).alias("one"), _each(done, upto).alias("two"),
        )
        asked = rows.filter((F.col("block") >= done) & (F.col("block") < upto)).select(
            "id", "label", "vector", "summary",
            _each(0, anchor_blocks).alias("one"), F.col("block").alias("two"),
        )
        new = asking.groupBy("one", "two").cogroup(asked.groupBy("one", "two")).applyInArrow(
            _searcher(same_label, keep), "anchor long, search long, id long, score long"
        )
        both = new if found is None else new.unionByName(found.drop("rank"))
        found = stored(both.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep), "found")
        reached = found.filter(F.col("rank") == keep).select("anchor", "search", F.col("score").alias("reached"))
        searches = searches.join(reached, ["anchor", "search"], "left").select(
            "anchor", "search", F.greatest("low", "reached").alias("low"), "high"
        )
        done, upto = upto, min(row_blocks, upto * GROWTH)
    return found


def _floor_share(score: Column, percent: int) -> Column:
    """``percent`` hundredths of a whole number, rounded down without leaving whole numbers."""
    times = score * percent
    return ((times - F.pmod(times, F.lit(100))) / 100).cast("long")


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest ones of other labels.

    ``anchor`` says which rows are anchors. A score is the inner product of two vectors whose components x have become
    floor(``scale`` * x), a whole number, so ties are real ones; they go to the smaller id. An anchor's positives are its
    first ``positives`` other rows of its label. A negative of a positive scores between ``low`` and ``high`` percent of
    what the positive does, which leaves out both easy rows and likely unlabelled positives. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score; fewer rows where fewer fit.

    Rows with a null id, label or vector, an empty vector, or a null or non-finite component take no part. Vectors of different
    lengths are not compared. Rows that repeat an id count as one. Ids are whole numbers, and scores must stay below
    10^16. An empty table gives no rows.
    """
    source = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"), anchor.alias("anchor")
    )
    sound = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & (F.size("vector") > 0)
    usable = source.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False))).dropDuplicates(["id"])
    whole = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    kind = whole.schema["label"].dataType.simpleString()
    rows = stored(whole.mapInArrow(_summarise, f"id long, label {kind}, vector array<long>, anchor boolean, summary array<double>"), "vectors")
    blocks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / BLOCK))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)))
    anchors = rows.filter("anchor")

    open_ends = anchors.select(F.col("id").alias("anchor"), F.col("id").alias("search"), F.lit(-FAR).alias("low"), F.lit(FAR).alias("high"))
    near = _best(anchors, open_ends, rows, blocks, True, positives)
    bands = near.select(
        "anchor", F.col("id").alias("search"), (-_floor_share(-F.col("score"), low)).alias("low"), _floor_share(F.col("score"), high).alias("high")
    ).filter("low <= high")
    hard = _best(anchors, bands, rows, blocks, False, negatives)
    scores = near.select("anchor", F.col("id").alias("search"), F.col("score").alias("positive_score"))
    return hard.join(scores, ["anchor", "search"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("search").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
