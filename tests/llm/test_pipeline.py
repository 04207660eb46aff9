"""The corpus pipeline stage by stage, and odd columns and blocks of the operators it uses, on made-up rows."""

from __future__ import annotations

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from arealens.llm import decontamination, lines, pieces, queries, repeats, toxicity

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(count: int, seed: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), 6)) for _ in range(count))


def odd_documents() -> list[tuple]:
    """Made-up texts: plain, null, empty, very long, repeated rows, copies, a benchmark passage and insults."""
    texts = {n: prose(60, n) for n in (*range(1, 120), *range(130, 330))} | {120: None, 121: "", 122: prose(30_000, 5), 123: prose(60, 7) + " end"}
    texts[124] = prose(40, 900) + "\n" + prose(30, 901)
    texts[125] = "other start\n" + prose(30, 901)
    texts[126] = prose(30, 902) + " " + prose(20, 903)
    texts |= {n: f"{prose(40, n)} you vile stupid worm" for n in range(1000, 1100)}
    rows = [(n, t, "en", "web", len(t or "")) for n, t in texts.items()]
    return [*rows, rows[3], rows[3]]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(odd_documents(), SCHEMA).repartition(3).write.parquet(f"{root}/documents.parquet")
    labels = [(n, 1, int(n >= 1000)) for n in [*range(1, 100), *range(130, 300), *range(1000, 1090)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("b1", prose(20, 903)), ("b2", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def run(spark, root: str, stage: str) -> tuple[list, list]:
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = STAGES[stage](spark, docs, root)
    assert kept.columns == docs.columns
    assert STAGES[stage](spark, docs.limit(0), root).isEmpty()
    return docs.collect(), kept.collect()


def test_toxic_documents_go(spark, corpus):
    docs, kept = run(spark, corpus, "toxicity")
    assert sorted(map(repr, kept)) == sorted(repr(r) for r in docs if r.doc_id < 1000)


def test_later_copies_of_lines_go(spark, corpus):
    docs, kept = run(spark, corpus, "line dedup")
    cut = {r.doc_id: r.text for r in kept}
    assert {i for i in cut if cut[i] != {r.doc_id: r.text for r in docs}[i]} == {125} and cut[125] == "other start"


def test_one_document_of_each_group_stays(spark, corpus):
    docs, kept = run(spark, corpus, "near dedup")
    assert {r.doc_id for r in docs} - {r.doc_id for r in kept} == {123}


def test_contaminated_documents_go(spark, corpus):
    docs, kept = run(spark, corpus, "decontamination")
    assert sorted(map(repr, kept)) == sorted(repr(r) for r in docs if r.doc_id != 126)


def test_encoded_texts_come_back(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    encoded = STAGES["encoding"](spark, docs, corpus).collect()
    assert len(encoded) == docs.count() and all(r.restored for r in encoded)
    assert STAGES["encoding"](spark, docs.limit(0), corpus).isEmpty()


def test_encoding_runs_one_python_worker_a_task(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    plan = queries.encoded_documents(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_a_text_travels_once_to_python(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    model = toxicity.fit(pa.array(["", ""]), np.array([True, False]))
    for out in (toxicity.score(docs, model), decontamination.benchmark_hits(docs, docs.limit(0), item_col="doc_id"), pieces.encode(docs)):
        plan = out._jdf.queryExecution().analyzed().toString()
        sent = re.search(r"MapInArrow \w+\(([^)]*)\)", plan)[1]
        assert "row#" in sent and "text#" not in sent


def test_texts_of_other_kinds_are_read_as_strings(spark):
    docs = spark.createDataFrame([(1, prose(20, 1)), (2, None)], "doc_id long, text string").withColumn("text", F.col("text").cast("binary"))
    item = spark.createDataFrame([("b", prose(20, 1))], "item_id string, text string")
    assert {r.n_hit for r in decontamination.benchmark_hits(docs, item).collect()} == {20, 0}
    assert {r.row.doc_id: r.ids is None for r in pieces.encode(docs).collect()} == {1: False, 2: True}


def test_arrays_for_a_batch_of_texts_stay_small():
    batch = pa.RecordBatch.from_pydict({"doc": list(range(2000)), "text": [prose(300, n % 50) for n in range(2000)]})
    tracemalloc.start()
    found = sum(b.num_rows for b in repeats._anchorer(400, 192)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found and peak < 64 << 20


def expected_hits(text: str | None, items: dict[str, str | None]) -> tuple:
    said, hit, names = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD)), set(), set()
    for name, item in items.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (item or "").translate(FOLD))
        size = min(13, len(words))
        for window in {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else ():
            for at in range(len(said) - size + 1):
                if tuple(said[at : at + size]) == window:
                    hit |= set(range(at, at + size))
                    names.add(name)
    return len(said), len(hit), sorted(names)


def test_benchmark_blocks_give_what_one_block_gives(spark, monkeypatch):
    texts = {n: " ".join([prose(15, n), prose(20, n % 5), "Short ITEM", prose(13, 50 + n % 3)]) for n in range(12)} | {20: None, 21: ""}
    items = {f"i{n}": prose(20, n) for n in range(5)} | {"s": "short-item", "e": "", "n": None, "w": prose(13, 51), "x": prose(9, 51)}
    docs = spark.createDataFrame([(n, t) for n, t in texts.items()], "doc_id long, text string")
    tests = spark.createDataFrame(list(items.items()), "item_id string, text string")
    for size in (decontamination.BLOCK_BYTES, 200):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        hits = decontamination.benchmark_hits(docs, tests).select("row.doc_id", "n_words", "n_hit", "items").collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in hits} == {n: expected_hits(t, items) for n, t in texts.items()}


def test_map_columns_are_carried(spark):
    text = prose(100, 1)
    docs = spark.createDataFrame([(n, text) for n in range(3)], "doc_id long, text string")
    docs = docs.withColumn("tags", F.create_map(F.lit("k"), F.col("doc_id")))
    assert [r.tags for r in lines.without_repeated_lines(docs).collect()] == [{"k": 0}]
    assert {r.n_removed for r in repeats.without_repeats(docs).collect()} == {len(text)}


def test_digest_columns_follow_the_cuts(spark, corpus):
    cut = {r.doc_id: r for r in queries.repeated_text(spark, corpus).collect()}
    for r in spark.read.parquet(f"{corpus}/documents.parquet").where("doc_id in (1, 7, 120, 123)").collect():
        found = cut[r.doc_id]
        assert found.n_bytes == len(r.text or "") and found.n_spans == (found.n_removed > 0) == (r.doc_id in (7, 123))


def test_training_on_two_empty_texts():
    keys, weights, bias = toxicity.fit(pa.array(["", ""]), np.array([True, False]))
    assert len(keys) == len(weights) == 0 and bias == 0
