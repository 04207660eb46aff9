"""Benchmark decontamination: test windows as a broadcast hash set, scanned over whole corpora."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.llm.stages import stored, whole_rows
from arealens.llm.textbytes import LOWER, Words, slices, text_of

WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
FILTER_BITS = 20
BLOCK_BYTES = 1 << 20


Windows = dict[int, dict[int, tuple[bytes, set[str]]]]


def test_windows(items: list[tuple[str | None, str]], length: int) -> tuple[Windows, dict[int, np.ndarray]]:
    """The windows of benchmark items by size and hash, with their words and the items they stand in.

    The second value marks the leading hash bits in use, for a quick first test of each size.
    """
    windows: Windows = {}
    column = pa.array([text for _, text in items], pa.string())
    for row, data, offsets in slices(column):
        words = Words(data, offsets, WORD_BYTES)
        for k, count in enumerate(words.counts.tolist()):
            size, first = min(length, count), int(words.first[k])
            if not size:
                continue
            grams = words.grams(size)
            known = windows.setdefault(size, {})
            for at in range(first, first + count - size + 1):
                _, names = known.setdefault(int(grams[at]), (spelled(data, words, at, size), set()))
                if items[row + k][0] is not None:
                    names.add(items[row + k][0])
    filters = {}
    for size, known in windows.items():
        filters[size] = np.zeros(1 << FILTER_BITS, dtype=bool)
        filters[size][np.array(list(known), dtype=np.uint64) >> np.uint64(64 - FILTER_BITS)] = True
    return windows, filters


def spelled(data: np.ndarray, words: Words, at: int, size: int) -> bytes:
    """The lower-case words of a window, one space between them."""
    return b" ".join(
        LOWER[data[a:b]].tobytes()
        for a, b in zip(words.starts[at : at + size].tolist(), words.ends[at : at + size].tolist(), strict=True)
    )


def _mark(
    batch: pa.RecordBatch, texts: pa.Array, windows: Windows, filters: dict[int, np.ndarray]
) -> tuple[np.ndarray, np.ndarray, list, list]:
    """Per text: the number of words and of hit words, the item names, and the hit byte spans."""
    before_items, before_spans = batch.column("items").to_pylist(), batch.column("spans").to_pylist()
    counts, hits, names, spans = [], [], [], []
    for row, data, offsets in slices(texts):
        words = Words(data, offsets, WORD_BYTES)
        edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
        found: dict[int, set[str]] = {}
        for size, known in windows.items():
            grams = words.grams(size)
            maybe = np.flatnonzero(filters[size][grams >> np.uint64(64 - FILTER_BITS)] & words.whole(size, len(grams)))
            for at, gram in zip(maybe.tolist(), grams[maybe].tolist(), strict=True):
                said, items = known.get(gram, (None, None))
                if said is not None and said == spelled(data, words, at, size):
                    edges[at] += 1
                    edges[at + size] -= 1
                    found.setdefault(int(words.text[at]), set()).update(items)
        inside = np.cumsum(edges[:-1]) > 0
        for k in range(len(offsets) - 1):
            first, last = int(words.first[k]), int(words.first[k + 1])
            mine, starts, ends = inside[first:last], words.starts[first:last], words.ends[first:last]
            base = int(offsets[k])
            for span in before_spans[row + k]:
                mine |= (starts - base >= span["start"]) & (ends - base <= span["end"])
            step = np.flatnonzero(np.diff(np.concatenate(([False], mine, [False])).astype(np.int8)))
            counts.append(last - first)
            hits.append(int(mine.sum()))
            names.append(sorted(found.get(k, set()) | set(before_items[row + k])))
            spans.append(
                [
                    {"start": int(starts[a]) - base, "end": int(ends[b - 1]) - base}
                    for a, b in zip(step[::2].tolist(), step[1::2].tolist(), strict=True)
                ]
            )
    return np.array(counts, dtype=np.int64), np.array(hits, dtype=np.int64), names, spans


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
) -> DataFrame:
    """Find the words of each document that lie in a window of ``window`` words of a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z as a-z. An item shorter
    than the window is one window. Returns a row per document: ``row`` (all its columns), ``n_words``,
    ``n_hit``, ``items`` (sorted names of the items found) and ``spans`` (hit runs as byte ranges of
    the text). Null and empty texts have no words. Items without a name mark words but are not
    listed; an empty benchmark marks nothing.

    The benchmark is read in blocks of bounded size, each broadcast to one scan of the documents,
    so no shuffle is needed and a large benchmark only adds scans. What a scan finds is stored before the next
    one, so a task never holds more than one block.
    """
    tests = benchmark.select(F.col(item_col).cast("string").alias("name"), F.col(item_text_col).cast("string").alias("said"))
    tests = tests.filter("said is not null")
    total = tests.agg(F.sum(F.octet_length("said"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    packed = whole_rows(documents, text_col)
    carried = packed.columns
    out = packed.select(
        *carried,
        F.lit(0).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_hit"),
        F.array().cast("array<string>").alias("items"),
        F.array().cast("array<struct<start:long,end:long>>").alias("spans"),
    )
    for block in range(blocks):
        part = tests.filter(F.pmod(F.xxhash64("name", "said"), F.lit(blocks)) == block)
        held = documents.sparkSession.sparkContext.broadcast(test_windows([tuple(r) for r in part.collect()], window))

        def scan(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, hits, names, spans = _mark(batch, text_of(batch, text_col), *held.value)
                yield pa.RecordBatch.from_arrays(
                    [*map(batch.column, carried), pa.array(counts), pa.array(hits),
                     pa.array(names, pa.list_(pa.string())), pa.array(spans, SPANS)],
                    names=[*carried, "n_words", "n_hit", "items", "spans"],
                )

        out = out.mapInArrow(scan, out.schema)
        if block < blocks - 1:
            out = stored(out, "hits")
    return out.drop("text")


def contaminated(share: int = 20) -> F.Column:
    """Whether at least one in ``share`` words of a document is a hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))


def decontaminate(documents: DataFrame, benchmark: DataFrame, share: int = 20, **names: str) -> DataFrame:
    """The documents, all columns as they were, without those that the benchmark contaminates."""
    return benchmark_hits(documents, benchmark, **names).filter(~contaminated(share)).select("row.*")


def without_hits(documents: DataFrame, benchmark: DataFrame, text_col: str = "text", **names: str) -> DataFrame:
    """The documents with the hit words cut out of their texts instead of whole documents dropped."""
    hits = benchmark_hits(documents, benchmark, text_col=text_col, **names)
    raw = F.col(f"row.`{text_col}`").cast("binary")
    edges = F.concat(
        F.array(F.lit(0).cast("long")), F.flatten(F.transform("spans", lambda s: F.array(s["start"], s["end"]))),
        F.array(F.octet_length(raw).cast("long")),
    )
    kept = F.transform(
        F.sequence(F.lit(0), F.size("spans")),
        lambda k: F.substring(raw, (edges[2 * k] + 1).cast("int"), (edges[2 * k + 1] - edges[2 * k]).cast("int")).cast("string"),
    )
    cut = F.when(F.size("spans") > 0, F.array_join(kept, "")).otherwise(F.col(f"row.`{text_col}`"))
    return hits.select(F.col("row").withField(f"`{text_col}`", cut).alias("row")).select("row.*")
