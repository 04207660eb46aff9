"""The prefix tree, license notices and hard negatives against plain Python statements, on made-up rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from arealens.llm import licenses, negatives, queries, trie

TURNS = "conv_id long, turn long, role string, text string, node string"
VECTORS = "vec_id long, embedding array<double>, label string, anchor string"


def odd_turns() -> list[tuple]:
    """Made-up chats: shared openings, copies, ties, nulls, repeated turns and one very long log."""
    rows = [(c, t, "user" if t % 2 else "bot", f"say {t}" if t < 3 else f"only {c % 4}", "x") for c in range(1, 30) for t in range(1, 2 + c % 5)]
    rows += [(40, None, "user", "first", None), (40, 1, None, None, None), (40, 1, "bot", "tie", None), (40, 1, "bot", "tie", None)]
    rows += [(c, t, "user", f"step {t}", "x") for c, length in ((50, 700), (51, 300), (52, 700)) for t in range(length)]
    return [*rows, (None, 1, "user", "no id", "x"), (70_000, 1, "user", "é\U0001f600", "x")]


def expected_nodes(rows: list[tuple], extra: list[int]) -> set[tuple]:
    said = defaultdict(list)
    for c, turn, role, text, _ in rows:
        if c is not None:
            said[c].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in said.items()} | {c: () for c in extra}
    members = defaultdict(list)
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, ids in members.items():
        own = (len(ids) - 1) * len(path[-1][1]) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += own
    return {
        (min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), children.get(path, 0), leaves[path], saved[path],
         hashlib.sha256(",".join(str(c) for c in sorted(ids) if paths[c] == path).encode()).hexdigest())
        for path, ids in members.items()
    }


def test_prefix_tree_matches_plain_python(spark):
    rows, extra = odd_turns(), [60, 61]
    ids = spark.createDataFrame([(c,) for c in extra], "conv_id long")
    got = queries.conversation_prefixes(spark.createDataFrame(rows, TURNS).repartition(5), ids).collect()
    want = expected_nodes(rows, extra)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_prefix_tree_of_an_empty_table(spark):
    tree = trie.prefix_trie(spark.createDataFrame([], TURNS))
    assert tree.nodes.isEmpty() and tree.ends.isEmpty()


def test_end_digests_join_pieces_in_order(spark):
    ends = spark.range(0, 200_000, 7).select(F.struct((F.col("id") % 2).alias("step")).alias("node"), F.col("id").alias("conv_id"))
    got = {r.node.step: r.sha256 for r in trie.end_digests(ends).collect()}
    for odd in (0, 1):
        assert got[odd] == hashlib.sha256(",".join(str(i) for i in range(0, 200_000, 7) if i % 2 == odd).encode()).hexdigest()


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT License.", [("mit", 0)]),
        ("Released UNDER -- the\nMIT licence!", [("mit", 1)]),
        ("under the MET license", []),
        ("Apache License, Version 2.0 and CC BY-NC 4.0", [("apache-2", 0), ("cc-by-nc", 0)]),
        ("Apache License, Version 1.1", []),
        ("Apache Licnse, Verson 2.0", [("apache-2", 2)]),
        ("GNU General Public License, version 3", [("gpl-3", 0)]),
        ("GNU General Publik Licence, version 2", [("gpl-2", 2)]),
        ("xunder the MIT license", [("mit", 1)]),
        ("under the MIT license " * 3, [("mit", 0)] * 3),
        ("é under the MIT license é", [("mit", 0)]),
        ("", []),
        (None, []),
    ],
)
def test_notice_places(text, labels):
    raw = (text or "").encode()
    words, found = licenses.Finder(licenses.NOTICES)(raw)
    assert [(f["label"], f["errors"]) for f in found] == labels
    for f in found:
        assert len(raw[: f["start"]].translate(licenses.FOLDED).split()) == f["word"] < words
        if not f["errors"]:
            assert raw[f["start"] : f["end"]].translate(licenses.FOLDED).split() == f["notice"].encode().split()


def test_notices_of_a_table(spark):
    long_text = "word " * 300_000 + "cc by nc"
    rows = [(1, long_text, "x"), (1, long_text, "x"), (2, None, None), (3, "plain", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    got = licenses.license_notices(docs).select("row.*", F.col("n_words"), F.col("found.word").alias("at")).collect()
    assert sorted((r.doc_id, r.n_words, r["at"]) for r in got) == [(1, 300_003, [300_000]), (1, 300_003, [300_000]), (2, 0, []), (3, 1, [])]
    assert licenses.license_notices(docs.limit(0)).isEmpty()


def labelled_vectors() -> list[tuple]:
    """Made-up vectors: copies, ties, odd components, other lengths, and one label with most rows."""
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 9))
    rows = [(i, (centres[i % 6] + 0.4 * rng.standard_normal(9)).tolist(), "a" if i % 3 else "bcd"[i % 9 // 3], "x") for i in range(600)]
    rows += [(600 + i, rows[10][1], "a" if i % 2 else "b", "x") for i in range(60)]
    odd = [None, [], [None] * 9, [float("nan")] * 9, [float("inf")] * 9, [0.0] * 9, [1.0, 2.0], [1.0, 3.0], [2.0, 2.0]]
    rows += [(700 + i, v, "ab"[i % 2], "x") for i, v in enumerate(odd)]
    return [*rows, rows[0], (800, rows[1][1], None, "x"), (None, rows[1][1], "a", "x"), (801, [1e6] * 9, "c", "x")]


def expected_negatives(rows: list[tuple], every: int) -> list[tuple]:
    usable = {
        i: (label, [int(np.floor(256 * x)) for x in v])
        for i, v, label, _ in rows
        if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)
    }
    out = []
    for a, (label, mine) in usable.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(mine, v)), i) for i, (_, v) in usable.items() if len(v) == len(mine))
        near = [(i, -s) for s, i in scores if usable[i][0] == label and i != a][:5]
        for positive, score in near:
            hard = [(i, -s) for s, i in scores if usable[i][0] != label and 30 * score <= -100 * s <= 90 * score][:10]
            out += [(a, positive, rank, i, score, s) for rank, (i, s) in enumerate(hard, 1)]
    return sorted(out)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    rows = labelled_vectors()
    want = expected_negatives(rows, 10)
    frame = spark.createDataFrame(rows, VECTORS).repartition(4)
    for block, piece in ((negatives.BLOCK, negatives.PIECE), (20, 7)):
        monkeypatch.setattr(negatives, "BLOCK", block)
        monkeypatch.setattr(negatives, "PIECE", piece)
        got = negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
        assert sorted(map(tuple, got)) == want and len(want) > 100
    assert negatives.hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).isEmpty()


def test_segment_summaries_bound_every_score():
    rng = np.random.default_rng(6)
    a, b = (rng.integers(-300, 300, (50, 13)).astype(float) for _ in range(2))
    left, right, exact, at = negatives.summaries(a), negatives.summaries(b), a @ b.T, 0
    for count in negatives.SEGMENTS:
        width = min(count, 13)
        middle = left[:, at : at + width] @ right[:, at : at + width].T
        around = left[:, at + width : at + 2 * width] @ right[:, at + width : at + 2 * width].T
        assert (np.abs(exact - middle) <= around + 1e-6).all()
        at += 2 * width
