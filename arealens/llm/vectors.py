"""Near-duplicate embeddings by sorted projection passes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.llm.links import components
from arealens.llm.stages import stored

BLOCK = 2048
PROBES = 256
BINS = 200


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors of a column of equally long lists."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def passes_needed(vectors: DataFrame, cosine: float, window: int, missed: float = 0.01) -> tuple[int, int]:
    """(passes, depth) after which a pair with just ``cosine`` has met, but for a share of ``missed``.

    Two vectors agree in a projection's sign with a chance that falls with their angle. Probes from
    all over the table are compared with every vector. This tells how many signs, the depth, it takes
    until no more than half a ``window`` of unlinked vectors agree with a probe; a near vector that
    agrees in as many lies in the window. The most crowded probe decides.
    """
    probes = [np.array(r["vector"]) for r in vectors.orderBy(F.xxhash64("id")).select("vector").limit(PROBES).collect()]
    probes = [v / np.linalg.norm(v) for v in probes]

    def crowd(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(probes), BINS + 1), dtype=np.int64)
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("vector")])
            for size in np.unique(sizes):
                unit = _matrix(batch.column("vector").take(pa.array(np.flatnonzero(sizes == size))))
                for k, probe in enumerate(probes):
                    if len(probe) == size:
                        near = unit @ probe
                        agree = 1 - np.arccos(np.clip(near[near < cosine], -1, 1)) / np.pi
                        seen[k] += np.bincount(np.ceil(agree * BINS).astype(np.int64), minlength=BINS + 1)
        at, agree = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(agree), pa.array(seen[at, agree])], names=["probe", "agree", "n"])

    found = vectors.select("vector").mapInArrow(crowd, "probe long, agree long, n long")
    seen = np.zeros((len(probes) + 1, BINS + 1))
    for r in found.groupBy("probe", "agree").agg(F.sum("n").alias("n")).collect():
        seen[r["probe"], r["agree"]] = r["n"]
    linked = 1 - math.acos(cosine) / math.pi
    chances = np.minimum(np.arange(BINS + 1) / BINS, linked)
    depth = 0
    while (seen @ chances**depth).max() > window / 2:
        depth += 1
    return math.ceil(math.log(missed) / math.log1p(-min(linked**depth, 1 - missed))), depth


def _keyer(passes: int, bits: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = np.array([len(v) for v in batch.column("vector")])
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                unit = _matrix(part.column("vector"))
                rng = np.random.default_rng(size)
                turns = [np.packbits(unit @ rng.standard_normal((unit.shape[1], bits)) > 0, axis=1) for _ in range(passes)]
                packed = np.stack(turns, axis=1).reshape(len(unit) * passes, -1)
                flat = pa.array([size.item().to_bytes(4, "big") + row.tobytes() for row in packed], pa.binary())
                order = pa.ListArray.from_arrays(np.arange(len(unit) + 1, dtype=np.int32) * passes, flat)
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("vector"), order], names=["id", "vector", "keys"])

    return keys


def _neighbours(window: int, least: float):
    """Compare each row of a sorted partition with the ``window`` rows before it.

    A row's link is left out where its nearest linked row has that link too: what the links
    connect stays the same, and a large group of copies gives few links a row.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, unit, turn, near = None, None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            new_ids, new_turn = batch.column("id"), batch.column("turn").to_numpy()
            sizes = np.array([len(v) for v in batch.column("vector")])
            width = int(sizes.max())
            rows = np.zeros((len(sizes), width))
            for size in np.unique(sizes):
                same = np.flatnonzero(sizes == size)
                rows[same, :size] = _matrix(batch.column("vector").take(pa.array(same)))
            new_turn = new_turn.astype(np.int64) << 32 | sizes
            if ids is not None:
                wide = max(width, unit.shape[1])
                unit, rows = (np.pad(m, ((0, 0), (0, wide - m.shape[1]))) for m in (unit, rows))
                new_ids, rows, new_turn = pa.concat_arrays([ids, new_ids]), np.vstack([unit, rows]), np.concatenate([turn, new_turn])
            old = 0 if ids is None else len(ids)
            linked = np.zeros((len(rows), window + 1), dtype=bool)
            if old:
                linked[:old] = near
            for gap in range(1, min(window, len(rows) - 1) + 1):
                first = max(gap, old)
                close = np.einsum("ij,ij->i", rows[first:], rows[first - gap : len(rows) - gap]) >= least
                linked[first:, gap] = close & (new_turn[first:] == new_turn[first - gap : len(rows) - gap])
            at, gaps = np.nonzero(linked[old:])
            at += old
            nearest = linked.argmax(axis=1)[at]
            needed = ~linked[at - nearest, gaps - nearest]
            a, b = at[needed], (at - gaps)[needed]
            yield pa.RecordBatch.from_arrays([new_ids.take(pa.array(a)), new_ids.take(pa.array(b))], names=["a", "b"])
            ids, unit, turn, near = new_ids[-window:], rows[-window:], new_turn[-window:], linked[-window:]

    return compare


def bundles(linked: int) -> int:
    """Over how many groups to spread components of one block, so that a group has about half a block of rows."""
    return max(997, math.ceil(2 * linked / BLOCK))


def _counter(least: float):
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[rows["asks"]], rows[~rows["asks"]]
        found = []
        if len(left) and len(right):
            sizes_a, sizes_b = left["vector"].map(len).to_numpy(), right["vector"].map(len).to_numpy()
            for size in np.intersect1d(sizes_a, sizes_b):
                a, b = left[sizes_a == size], right[sizes_b == size]
                close = _matrix(pa.array(a["vector"])) @ _matrix(pa.array(b["vector"])).T >= least
                groups_a, groups_b = a["part"].to_numpy(), b["part"].to_numpy()
                close &= groups_a[:, None] == groups_b[None, :]
                found.append(pd.DataFrame({"id": a["id"].to_numpy(), "linked": close @ b["copies"].to_numpy()}))
        return pd.concat(found) if found else pd.DataFrame({"id": left["id"].iloc[:0], "linked": np.zeros(0, np.int64)})

    return count


def near_duplicates(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cosine: float = 0.95,
    passes: int = 16,
    bits: int = 64,
    window: int = 48,
) -> DataFrame:
    """Group vectors that have a cosine of ``cosine`` or more.

    Each pass sorts all vectors by the signs of ``bits`` random projections and compares every one
    with the ``window`` before it, so near vectors meet in some pass. There are at least ``passes``, and more
    of them, with more signs, the more crowded the table is. Their links, united over all
    passes, give the components. Within a component every vector is then compared with all others in
    blocks, which finds the links that no window held and emits counts, not pairs.

    Returns a row per input row: the id column, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept``. Vectors that are null, empty or zero, or hold
    null or non-finite components, link with nothing; neither do vectors of different lengths.
    Equal vectors are compared once. Rows that repeat an id count as one vector. A row without an id
    is kept and has no component.
    """
    source = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    id_type = source.schema["id"].dataType.simpleString()
    sound = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = source.filter(F.col("id").isNotNull() & F.coalesce(sound & F.exists("vector", lambda x: x != 0), F.lit(False)))
    named = usable.dropDuplicates(["id"]).withColumn("same", F.xxhash64("vector"))
    classes = stored(named.groupBy("same").agg(F.min("id").alias("class"), F.count("*").alias("copies")), "classes")
    members = stored(named.join(classes, "same").select("id", "class", "copies", F.when(F.col("id") == F.col("class"), F.col("vector")).alias("vector")), "members")
    distinct = members.filter("vector is not null").select("id", "vector")
    needed, depth = passes_needed(distinct, cosine, window)
    passes, bits = max(passes, needed), max(bits, depth)
    keyed = distinct.mapInArrow(_keyer(passes, bits), f"id {id_type}, vector array<double>, keys array<binary>")
    ordered = keyed.select("id", "vector", F.posexplode("keys").alias("turn", "key")).repartitionByRange("turn", "key")
    found = stored(
        ordered.sortWithinPartitions("turn", "key")
        .select("id", "vector", "turn")
        .mapInArrow(_neighbours(window, cosine), f"a {id_type}, b {id_type}")
        .distinct(),
        "links",
    )
    groups = stored(components(found), "groups")
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    grouped = (
        members.filter("vector is not null")
        .join(groups, "id")
        .join(sizes, "component")
        .select(
            "id", "vector", "copies", F.col("component").alias("part"), blocks.alias("blocks"),
            F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"),
        )
    )
    bundle = F.when(F.col("blocks") > 1, F.xxhash64("part")).otherwise(F.pmod(F.xxhash64("part"), F.lit(bundles(groups.count())))).alias("bundle")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    spread = grouped.select("id", "vector", "copies", "part", bundle, "block", others.alias("other"))
    asking = spread.withColumn("asks", F.lit(True))
    asked = spread.select("id", "vector", "copies", "part", "bundle", F.col("other").alias("block"), F.col("block").alias("other"))
    counted = (
        asking.unionByName(asked.withColumn("asks", F.lit(False)))
        .groupBy("bundle", "block", "other")
        .applyInPandas(_counter(cosine), f"id {id_type}, linked long")
        .groupBy(F.col("id").alias("class"))
        .agg(F.sum("linked").alias("linked"))
    )
    result = members.join(counted, "class", "left").join(groups.withColumnRenamed("id", "class"), "class", "left").select(
        "id", (F.coalesce("linked", "copies") - 1).alias("n_links"), F.coalesce("component", "class").alias("component_id")
    )
    return (
        vectors.select(F.col(id_col).alias("id"))
        .join(result, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
            F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"),
        )
    )
