"""The prefix tree of a corpus of conversations, and what sharing its prefixes saves.

Subtree figures are summed by depth bands. A node hands its amounts only to the ancestors in its
own band of ``HEIGHT`` steps. The top nodes of all bands form a smaller tree, which is summed in the
same way; their totals then go on to the ancestors in the band above. So a node meets at most
``HEIGHT`` ancestors in a round, and the rounds grow with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealens.llm.stages import stored

HEIGHT = 16
ID_BITS = 16


class Trie(NamedTuple):
    """``nodes``: a row per distinct prefix; ``ends``: for each conversation, the node it ends at."""

    nodes: DataFrame
    ends: DataFrame


def ordered_turns(turns: DataFrame, *carried: str) -> DataFrame:
    """``turns`` (id, turn, role, text) as (id, part, at, ``carried``) in the order in which they were said.

    Turns run by number, null first, then by role and text. ``at`` rises along a conversation; a very
    long one is dealt over several parts, so no task holds it whole.
    """
    order = ["id", "turn", "role", "text"]
    dealt = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(
        dealt.select("id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"), *carried), "turns"
    )


def running(
    rows: DataFrame, names: dict[str, str], total: Callable[[str], Column], joined: Callable[[Column, Column], Column]
) -> DataFrame:
    """Add to ordered turns the running ``total`` of columns, each under its new name in ``names``.

    Totals run inside each part. Only a conversation that crosses parts needs those of its earlier
    ones, a table with fewer rows than there are parts, which is why it may be broadcast.
    """
    here = Window.partitionBy("id", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("id", "part").agg(*[total(c).alias(f"earlier_{name}") for name, c in names.items()])
    before = blocks.withColumns({f"earlier_{name}": total(f"earlier_{name}").over(earlier) for name in names})
    before = before.filter(F.col(f"earlier_{next(iter(names))}").isNotNull())
    so_far = {name: joined(total(c).over(here), F.coalesce(f"earlier_{name}", F.lit(0))) for name, c in names.items()}
    return rows.join(F.broadcast(before), ["id", "part"], "left").withColumns(so_far).drop(*[f"earlier_{name}" for name in names])


def numbered(rows: DataFrame) -> DataFrame:
    """Ordered turns with their ``step`` in the conversation, from 1."""
    return running(rows.withColumn("each", F.lit(1)), {"step": "each"}, F.sum, lambda here, before: here + before).drop("each")


def _paths(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Every conversation's way down: (id, node, parent, chars) for each step from the root on.

    A node is named by its depth and two 64-bit hashes of the turns so far, order included.
    """
    said = turns.withColumns(
        {"one": F.xxhash64("role", "text"), "two": F.xxhash64(F.lit(1), "text", "role"), "chars": F.length("text").cast("long")}
    )
    steps = stored(numbered(ordered_turns(said, "one", "two", "chars")), "steps")
    keyed = steps.withColumns({"one": F.xxhash64("step", "one", "two"), "two": F.xxhash64("two", "one", "step")})
    down = running(keyed, {"a": "one", "b": "two"}, F.bit_xor, lambda here, before: here.bitwiseXOR(before))
    node = F.struct("step", "a", "b")
    parent = F.struct((F.col("step") - 1).alias("step"), F.col("a").bitwiseXOR(F.col("one")).alias("a"), F.col("b").bitwiseXOR(F.col("two")).alias("b"))
    nodes = down.select("id", node.alias("node"), parent.alias("parent"), "chars")
    zero = F.lit(0).cast("long")
    root = F.struct(zero.alias("step"), zero.alias("a"), zero.alias("b"))
    tops = ids.select("id", root.alias("node"), F.lit(None).cast(nodes.schema["parent"].dataType).alias("parent"), zero.alias("chars"))
    return stored(nodes.unionByName(tops), "paths")


def _subtree_sums(ways: DataFrame, amounts: DataFrame) -> DataFrame:
    """Each node's ``leaves`` and ``saved`` summed over its subtree.

    ``ways`` (id, step, node, parent, mine) are conversations' ways down the tree, and ``mine`` marks one
    row of every node. ``amounts`` (node, leaves, saved) may hold several rows of a node.
    """
    banded = ways.withColumn("band", F.floor(F.col("step") / HEIGHT))
    line = Window.partitionBy("id", "band").orderBy("step")
    above = stored(
        banded.withColumn("above", F.collect_list("node").over(line)).filter("mine").select("node", "parent", "above"), "above"
    )

    def within_bands(given: DataFrame) -> DataFrame:
        return _added(given.join(above, "node").select(F.explode("above").alias("node"), "leaves", "saved"))

    tops = banded.filter(F.col("step") % HEIGHT == 0).select("id", "band", "node", "mine")
    if tops.filter("band > 0").isEmpty():
        return within_bands(amounts)
    over = tops.select("id", (F.col("band") + 1).alias("band"), F.col("node").alias("parent"))
    higher = stored(tops.join(over, ["id", "band"], "left").withColumnRenamed("band", "step"), "ways")
    partial = within_bands(amounts).join(higher.filter("mine").select("node"), "node")
    whole = _subtree_sums(higher, stored(partial, "amounts"))
    handed_up = _added(whole.join(above.filter("parent is not null"), "node").select(F.col("parent").alias("node"), "leaves", "saved"))
    return within_bands(amounts.unionByName(handed_up))


def _added(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("node").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def prefix_trie(
    conversations: DataFrame,
    ids: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> Trie:
    """The tree of all turn sequences with which conversations begin.

    A node stands for a distinct sequence of first turns (role and text), from the root, which has
    none. ``nodes`` has its smallest member (the id column), ``depth``, the parent's smallest member,
    ``n_convs`` (members: conversations that begin so), ``n_children``, ``n_leaves`` (ends of the subtree) and
    ``saved_tokens``: the code points of the subtree that need not be stored or encoded again because
    members share them. ``ends`` has ``node``, also a column of ``nodes``, and the whole-number id of each
    conversation that ends there.

    Turns run by number, null first, then by role and text; repeated rows are turns of their own. A null
    role or text reads as empty. ``ids`` may name conversations without turns, which end at the root.
    Rows without an id are left out, other columns are ignored, and an empty table gives no nodes.
    """
    turns = conversations.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    named = turns.select("id")
    if ids is not None:
        named = named.unionByName(ids.select(F.col(id_col).alias("id")).filter("id is not null"))
    paths = _paths(turns, named.distinct())
    found = paths.groupBy("node").agg(F.min("id").alias("first"), F.count("*").alias("n_convs"), F.max("parent").alias("parent"), F.max("chars").alias("chars"))
    children = found.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(found.join(children, "node", "left").fillna(0, ["n_children"]), "nodes")

    owners = nodes.select(F.col("first").alias("id"), "node", F.lit(True).alias("mine"))
    ways = (
        paths.join(owners.select("id").distinct(), "id", "left_semi")
        .join(owners, ["id", "node"], "left")
        .select("id", "node.step", "node", "parent", F.coalesce("mine", F.lit(False)).alias("mine"))
    )
    amounts = nodes.select(
        "node", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")
    )
    sums = _subtree_sums(stored(ways, "ways"), amounts)
    parents = nodes.select(F.col("node").alias("parent"), F.col("first").alias(f"parent_{id_col}"))
    table = nodes.join(sums, "node").join(parents, "parent", "left").select(
        F.col("first").alias(id_col),
        F.col("node.step").alias("depth"),
        f"parent_{id_col}",
        "n_convs",
        "n_children",
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        "node",
    )
    return Trie(table, paths.groupBy("id").agg(F.max("node").alias("node")).select("node", F.col("id").alias(id_col)))


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined pieces; a partition holds nodes whole, pieces in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, text in zip(batch.column("node").to_pylist(), batch.column("text").to_pylist(), strict=True):
            if key == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(text.encode())
        yield _digests(done, batch.schema.field("node").type)
    if node is not None:
        yield _digests([(node, digest.hexdigest())], batch.schema.field("node").type)


def _digests(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([n for n, _ in done], kind), pa.array([d for _, d in done], pa.string())], names=["node", "sha256"]
    )


def end_digests(ends: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(node, sha256) of the ascending, comma-joined ids that end at each node.

    Ids are joined in pieces of at most 65,536, and the pieces of a node hashed one after the other,
    so a node where a large part of all conversations ends takes no more memory than others.
    """
    pieces = ends.groupBy("node", F.shiftright(id_col, ID_BITS).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list(id_col)).cast("array<string>"), ",").alias("text")
    )
    kind = ends.schema["node"].dataType.simpleString()
    return pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "text").mapInArrow(_hash_runs, f"node {kind}, sha256 string")
