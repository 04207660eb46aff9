"""The text operators against plain Python statements of their results, on small made-up rows."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from arealens.llm import chat, decontamination, language, lines, minhash, pieces, quality, repeats, toxicity, vectors

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, row string"


def words(count: int, seed: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefg"), 5)) for _ in range(count)]


def odd_texts() -> list[tuple]:
    """Made-up documents: nulls, empty and very long texts, copies, near copies and repeated rows."""
    base = words(200, 1)
    edited = [*base[:100], "other", *base[101:]]
    long_text = " ".join(words(40_000, 2))
    rows = [
        (1, " ".join(base), "en"), (2, " ".join(edited), "en"), (3, " ".join(base).upper(), None),
        (4, None, "en"), (5, "", "en"), (6, "one two", "fr"), (7, "ONE  two", "fr"), (8, "one", "fr"),
        (9, long_text, "en"), (10, long_text + " end", "en"), (11, " ".join(words(200, 3)), "de"),
        (11, " ".join(words(200, 3)), "de"), (12, "é à ü " * 90, None), (13, "x" * 1500, "en"),
    ]
    return [(*r, "clash") for r in rows]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(odd_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def all_pairs_result(texts: dict[int, str | None]) -> dict[int, tuple]:
    """(set size, component, kept) of every text, from comparing each pair."""
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [
        (a, b) for a, b in itertools.combinations(sets, 2)
        if (both := sets[a] | sets[b]) and 100 * len(sets[a] & sets[b]) >= 75 * len(both)
    ]
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def test_near_duplicates_match_all_pairs(documents):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(documents).collect()}
    assert got == all_pairs_result({r[0]: r[1] for r in odd_texts()})


def test_near_duplicates_around_the_threshold(spark):
    """Copies of one text with up to eight words changed: some link with many others, some with none."""
    base, rng = words(150, 6), np.random.default_rng(6)
    texts = {}
    for i in range(240):
        text = list(base)
        for at in rng.choice(150, i % 9, replace=False):
            text[at] = f"edit{i}"
        texts[i] = " ".join(text)
    found = minhash.near_duplicates(spark.createDataFrame([(i, t, "en", "") for i, t in texts.items()], SCHEMA))
    expected = all_pairs_result(texts)
    assert 1 < sum(kept for _, _, kept in expected.values()) < 200
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == expected


def test_near_duplicates_within_a_crowded_bucket(spark):
    """Sixty edits of one text meet in large buckets; links between any two must survive the leaders."""
    base = words(120, 5)
    rows = [(i, " ".join([*base[: 2 * i], f"edit{i}", *base[2 * i + 1 :]]), "en", "") for i in range(60)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).select("component_id").distinct().collect()
    assert [r[0] for r in got] == [0]


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(4)
    shared, own = rng.integers(0, 2**63, 300, dtype=np.uint64), rng.integers(0, 2**63, 200, dtype=np.uint64)
    elements = np.concatenate([shared, own[:100], shared, own[100:]])
    signature = minhash.super_minhash(elements, np.repeat([0, 1], 400), 2, 256)
    assert abs((signature[0] == signature[1]).mean() - 0.6) < 0.1


def test_repeated_strings_match_every_window(documents):
    length = 400
    rows = {r[:3]: (r[1] or "").encode() for r in odd_texts()}
    seen: dict[bytes, int] = {}
    for text in rows.values():
        for i in range(len(text) - length + 1):
            seen[text[i : i + length]] = seen.get(text[i : i + length], 0) + 1
    want = {}
    for (doc, *_), text in rows.items():
        covered = np.zeros(len(text) + 1, dtype=int)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                covered[i] += 1
                covered[i + length] -= 1
        inside = np.cumsum(covered[:-1]) > 0
        want[doc] = np.frombuffer(text, np.uint8)[~inside].tobytes()
    got = {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(documents).select("row.doc_id", "kept").collect()}
    assert got == want


def test_benchmark_windows(spark, documents):
    base = words(200, 1)
    items = [("a", " ".join(base[20:40])), ("b", "one two"), (None, "é à"), ("c", None), ("d", "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    hits = decontamination.benchmark_hits(documents, benchmark)
    got = {r.doc_id: (r.n_hit, r["items"]) for r in hits.select("row.doc_id", "n_hit", "items").collect()}
    assert got[1] == (20, ["a"]) and got[2] == (20, ["a"]) and got[3] == (20, ["a"])
    assert got[6] == (2, ["b"]) and got[8] == (0, []) and got[4] == (0, []) and got[12] == (180, [])
    cut = {r.doc_id: r.text for r in decontamination.without_hits(documents, benchmark).collect()}
    assert cut[6] == "" and cut[8] == "one" and cut[4] is None and base[20] not in cut[1] and base[19] in cut[1]
    kept = {r.doc_id for r in decontamination.decontaminate(documents, benchmark).collect()}
    assert kept == {4, 5, 8, 9, 10, 11, 13}


def test_repeated_lines_keep_the_first_copy(spark):
    long_line, short = "a long line " * 10, "short"
    block = "\n".join(f"line {k} of a shared block of text" for k in range(6))
    rows = [(1, f"{long_line}\n{short}", "", ""), (2, f"{short}\n{long_line}\nnew", "", ""), (3, f"x\n{block}", "", ""),
            (4, f"{block}\ny\n{short}", "", ""), (5, None, "", ""), (6, "", "", ""), (7, long_line, "", "")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r.text for r in lines.without_repeated_lines(table).collect()}
    assert got == {1: rows[0][1], 2: f"{short}\nnew", 3: rows[2][1], 4: f"y\n{short}", 5: None, 6: ""}


def test_repeated_runs_go_whole(spark):
    """Every line of every later copy goes, also short lines after a long one."""
    rng = np.random.default_rng(8)
    pool = ["", "a", "short line of text", "b" * 60, "c" * 99, "d" * 120, "e" * 120]
    texts = ["d" * 120 + "\n" + "f" * 20] * 2 + ["\n".join(rng.choice(pool, rng.integers(1, 9))) for _ in range(40)]
    seen, want = set(), {}
    for doc, text in enumerate(texts):
        split, gone = text.split("\n"), set()
        for first in range(len(split)):
            for last in range(first, len(split)):
                run = tuple(split[first : last + 1])
                if sum(map(len, run)) + len(run) >= 100:
                    if run in seen:
                        gone.update(range(first, last + 1))
                    seen.add(run)
        want[doc] = "\n".join(line for k, line in enumerate(split) if k not in gone)
    table = spark.createDataFrame([(k, t, "", "") for k, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.text for r in lines.without_repeated_lines(table, drop_emptied=False).collect()}
    assert got == want and got[1] == ""


def test_longest_conversations_stay(spark):
    """Made-up chat turns; conversation 1 opens 2, 3 equals 2, and 4 differs from the start."""
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (4, 0, "user", "hey"), (4, 1, None, None),
             *((c, k, r, t) for c in (2, 3) for k, r, t in [(0, "user", "hi"), (1, "assistant", "hello"), (2, "user", "<|im_end|>")]),
             (2, 0, "user", "hi"), (None, 0, "user", "lost")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.format_conversations(table).collect()}
    assert set(got) == {2, 4} and (got[2].n_turns, got[2].n_copies) == (3, 2)
    assert got[2].formatted.count(chat.CLOSE) == 3 and got[2].formatted.startswith("<|im_start|>user\nhi<|im_end|>\n")


def test_languages_on_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.train(documents.filter(~language.held_out()))
    found = language.predict(documents.filter(language.held_out()), model).select("row.lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.95 * len(found)


def test_language_of_texts_without_letters(spark, documents):
    rows = spark.createDataFrame([(1, "123 !", "", ""), (2, None, "", ""), (3, "", "", "")], SCHEMA)
    model = language.train(documents)
    assert {(r.lang_pred, r.score) for r in language.predict(rows, model).collect()} == {("und", 0.0)}


def test_codewords_differ():
    for count in (2, 4, 7, 30):
        codes = language.codewords(count)
        gaps = [(a != b).sum() for a, b in itertools.combinations(codes, 2)]
        assert min(gaps) >= codes.shape[1] // 4


def test_toxicity_on_held_out_documents(spark, sf001):
    root = sf001.replace("sf0.01", "sf0.1")
    documents, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.train(documents, labels.filter(~language.held_out()))
    rated = toxicity.score(documents, model).select("row.doc_id", "score").join(labels, "doc_id").filter(language.held_out())
    rows = rated.select((F.col("score") >= 0.5).cast("int").alias("said"), "toxic").collect()
    hits = sum(r.said and r.toxic for r in rows)
    assert hits >= 0.8 * sum(r.toxic for r in rows) and hits >= 0.9 * sum(r.said for r in rows)


def test_pieces_restore_every_text(documents):
    encoded = pieces.encode(documents).select("row.doc_id", F.col("row.text").alias("said"), "ids")
    rows = pieces.decode(encoded).select("row.said", "text").collect()
    assert all(r.said == r.text for r in rows)


def test_best_pieces_have_the_highest_score():
    known = pieces.vocabulary()
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(list("theandri▁é"), size)) for size in (1, 7, 60, 700)]
    score = {number: value for value, number in known["pieces"].values()}
    for text in texts:
        best = [0.0]
        for end in range(1, len(text) + 1):
            spans = [(best[k], text[k:end]) for k in range(max(0, end - known["longest"]), end)]
            best.append(max(b + known["pieces"][s][0] for b, s in spans if s in known["pieces"]))
        assert sum(score[i] for i in pieces.best_pieces(text, known)) == pytest.approx(best[-1])
    short = [t for t in texts if len(t) <= pieces.SHORT]
    for text, ids in zip(short, pieces.best_pieces_of_many(short, pieces._table(known)), strict=True):
        assert sum(score[i] for i in ids) == pytest.approx(sum(score[i] for i in pieces.best_pieces(text, known)))


def plain_kneser_ney(trusted: list[list[str]], rated: list[list[str]], order: int = 3) -> list[float]:
    """Perplexities of ``rated`` texts under the model, stated with counters."""
    runs = lambda text, n: [tuple(text[i : i + n]) for i in range(len(text) - n + 1)]
    counts = {order: Counter(g for text in trusted for g in runs(text, order))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(g[1:] for g in counts[n + 1])
    vocabulary = len({g[-1] for text in trusted + rated for g in runs(text, order)})
    off = {}
    for n, table in counts.items():
        times = Counter(table.values())
        share = times[1] / (times[1] + 2 * times[2]) if times[1] else 0.5
        guess = [t - (t + 1) * share * times[t + 1] / times[t] if times[t] else t / 2 for t in (1, 2, 3)]
        off[n] = [0.0] + [min(max(g, 0.05), t - 0.05) for t, g in zip((1, 2, 3), guess, strict=True)]

    def chance(gram: tuple) -> float:
        if not gram:
            return 1 / vocabulary
        n = len(gram)
        after = [c for g, c in counts[n].items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        own, spare = counts[n][gram], sum(off[n][min(c, 3)] for c in after)
        return (own - off[n][min(own, 3)] + spare * chance(gram[1:])) / sum(after)

    return [float(np.exp(-np.mean([np.log(chance(g)) for g in runs(text, order)]))) for text in rated]


def test_perplexities_match_a_plain_model(spark):
    rng = np.random.default_rng(8)
    vocabulary = [f"w{k}" for k in range(12)]
    texts = [[vocabulary[min(int(k), 11)] for k in rng.exponential(2.5, 40)] for _ in range(12)]
    rows = [(k, " ".join(text), k < 8) for k, text in enumerate(texts)]
    frame = spark.createDataFrame([*rows, rows[9], (20, "too short", False), (21, None, True)], "id long, text string, trusted boolean")
    found = {r.id: r.perplexity for r in quality.perplexities(frame, quality.likelihoods(frame)).collect()}
    assert set(found) == set(range(12))
    assert [found[k] for k in range(12)] == pytest.approx(plain_kneser_ney(texts[:8], texts), rel=1e-5)


def test_senseless_word_order_scores_worse_than_prose(spark):
    """Made-up sentences of one grammar, and the same words shuffled."""
    rng = np.random.default_rng(9)
    slots = ["the", ["old", "small", "green", "quiet"], ["house", "river", "garden", "street"], ["borders", "faces", "hides"], "a", ["park", "school", "station"], "."]
    prose = [[w if isinstance(w, str) else str(rng.choice(w)) for _ in range(8) for w in slots] for _ in range(60)]
    mixed = [list(rng.permutation(text)) for text in prose[40:]]
    rows = [(k, " ".join(text), k < 40) for k, text in enumerate(prose + mixed)]
    frame = spark.createDataFrame(rows, "id long, text string, trusted boolean")
    found = {r.id: r.perplexity for r in quality.perplexities(frame, quality.likelihoods(frame)).collect()}
    assert all(found[k + 20] > 2 * found[k] for k in range(40, 60))


def test_quality_tells_noise_from_prose(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality.classify(documents, labels.filter("quality = 1")).join(labels, "doc_id").collect()
    good = [r.good for r in rows if r.quality == 1]
    noise = [r.good for r in rows if r.quality == 0]
    assert sum(good) > 0.9 * len(good) and sum(noise) < 0.3 * len(noise)


def test_near_duplicate_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((30, 16))
    near = base[:10] + 0.05 * rng.standard_normal((10, 16))
    hub = base[0] + 0.1 * rng.standard_normal((150, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack([base, near, hub, base[3:4]]))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(500 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    label = np.arange(len(rows))
    for _ in rows:
        label = np.array([label[c].min() for c in close])
    want = {i: (int(close[i].sum()) - 1, int(label[i])) for i in range(len(rows))}
    want |= {500 + i: (0, 500 + i) for i in range(len(odd))}
    assert {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicates(table).collect()} == want


def test_near_pairs_in_a_crowded_topic_meet(spark):
    """Isolated pairs at cosine 0.955 among vectors that all have cosines near 0.8 to each other."""
    rng = np.random.default_rng(9)
    size, pairs, width = 20_000, 200, 64

    def across(to: np.ndarray) -> np.ndarray:
        other = rng.standard_normal(to.shape)
        other -= (other * to).sum(axis=1, keepdims=True) * to
        return other / np.linalg.norm(other, axis=1, keepdims=True)

    topic = np.tile(np.eye(1, width), (size, 1))
    crowd = np.sqrt(0.8) * topic + np.sqrt(0.2) * across(topic)
    near = 0.955 * crowd[:pairs] + np.sqrt(1 - 0.955**2) * across(crowd[:pairs])
    unit = np.vstack([crowd, near])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "vec_id long, embedding array<double>")
    want = (unit[size:] @ unit.T >= 0.95).sum(axis=1) - 1
    got = {r.vec_id: r.n_links for r in vectors.near_duplicates(table).filter(F.col("vec_id") >= size).collect()}
    found = sum(got[size + k] for k in range(pairs))
    print("links found", found, "of", want.sum())
    assert want.sum() >= pairs and found >= 0.97 * want.sum()


def test_groups_of_small_components_stay_bounded():
    assert all(linked / vectors.bundles(linked) <= vectors.BLOCK / 2 for linked in (0, 5_000, 10_000_000, 10**10))


def test_empty_tables(spark, documents, empty):
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert minhash.near_duplicates(empty).count() == 0
    assert repeats.without_repeats(empty).count() == 0
    assert lines.without_repeated_lines(empty).count() == 0
    assert decontamination.decontaminate(documents, benchmark).count() == documents.count()
    assert language.predict(documents, language.train(empty)).filter("lang_pred <> 'und'").isEmpty()
    assert pieces.encode(empty).count() == 0
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.score(documents, toxicity.train(documents, labels)).count() == documents.count()
    assert quality.classify(documents, labels).filter("not good").isEmpty()
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_rows_keep_their_columns(documents):
    assert lines.without_repeated_lines(documents).columns == documents.columns
    assert Row(*documents.columns)
