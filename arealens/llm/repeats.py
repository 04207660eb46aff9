"""Removal of long byte strings that occur more than once in a corpus, in exact form.

The method is bucket-pointer refinement of a suffix array: q-gram buckets first, then splits by
what stands at other offsets, and only buckets that are still mixed go on. Sorting every suffix
would move many times the corpus, so the buckets hold chosen offsets only. Each string of
``length`` bytes has one anchor, the q-gram in it with the smallest hash. The choice depends on
the string alone, so equal strings meet in one bucket and at the same distance from their anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.llm.stages import row_hash, small_side, stored
from arealens.llm.textbytes import SLICE_BYTES, Rolling, slices

PLACE = np.uint64(SLICE_BYTES - 1)


def _sliding_minimum(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from running minima of blocks in both directions."""
    size = len(keys) - width + 1
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:size], ahead[width - 1 : width - 1 + size])


def _pieces(column: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices with at most SLICE_BYTES bytes; a longer text comes in parts that share length - 1 bytes."""
    for row, data, offsets in slices(column):
        if len(data) <= SLICE_BYTES:
            yield row, 0, data, offsets
            continue
        for base in range(0, len(data) - length + 1, SLICE_BYTES - length + 1):
            part = data[base : base + SLICE_BYTES]
            yield row, base, part, np.array([0, len(part)])


def _anchorer(length: int, gram: int):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = batch.column("doc")
            for row, base, data, offsets in _pieces(batch.column("text"), length):
                long_enough = np.flatnonzero(np.diff(offsets) >= length)
                if not len(long_enough):
                    continue
                rolling = Rolling(data)
                at = np.arange(len(data) - gram + 1)
                hashes = rolling.of(at, at + gram)
                lowest = _sliding_minimum((hashes & ~PLACE) | (PLACE - at.astype(np.uint64)), length - gram + 1)
                anchor = (PLACE - (lowest & PLACE)).astype(np.int64)
                opened = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(opened, offsets[long_enough], 1)
                np.add.at(opened, offsets[long_enough + 1] - length + 1, -1)
                starts = np.flatnonzero(np.cumsum(opened)[: len(anchor)] > 0)
                mine = anchor[starts]
                first = np.flatnonzero(np.concatenate(([True], (mine[1:] != mine[:-1]) | (np.diff(starts) != 1))))
                low = starts[first]
                high = starts[np.concatenate((first[1:], [len(starts)])) - 1]
                text = np.searchsorted(offsets, low, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        documents.take(pa.array(row + text)),
                        pa.array(low - offsets[text] + base),
                        pa.array((high - low).astype(np.int32)),
                        pa.array((mine[first] - low).astype(np.int32)),
                        pa.array(hashes[mine[first]].view(np.int64)),
                        pa.array(rolling.of(low, high + length).view(np.int64)),
                    ],
                    names=["doc", "at", "last", "lead", "bucket", "block"],
                )

    return anchors


def _divider(length: int, width: int):
    """Splits runs of strings around one anchor into cells of ``width`` strings.

    ``core`` is the part that all strings of a cell share, ``full`` spans them all. The grid
    starts at the anchor, so equal strings lie in the same cell wherever they occur.
    """

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, first, last = (batch.column(c).to_numpy().astype(np.int64) for c in ("lead", "first", "last"))
            for row, data, offsets in slices(batch.column("around")):
                rolling = Rolling(data)
                rows = np.arange(row, row + len(offsets) - 1)
                low = (lead[rows] - last[rows]) // width
                count = (lead[rows] - first[rows]) // width - low + 1
                own = np.repeat(rows, count)
                cell = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
                near, far = lead[own] - cell * width, lead[own] - cell * width - width + 1
                base, size = offsets[own - row], np.diff(offsets)[own - row]
                inside = (far >= 0) & (near + length <= size)
                start, end = np.where(inside, far, 0), np.where(inside, near + length, 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).take(pa.array(own)) for c in ("doc", "at", "lead", "single")),
                        pa.array(np.maximum(first[own], far).astype(np.int32)),
                        pa.array(np.minimum(last[own], near).astype(np.int32)),
                        pa.array(rolling.of(base + near, base + far + length).view(np.int64)),
                        pa.array(near.astype(np.int32)),
                        pa.array(rolling.of(base + start, base + end).view(np.int64), mask=~inside),
                        pa.array(far.astype(np.int32)),
                    ],
                    names=["doc", "at", "lead", "single", "first", "last", "core", "core_at", "full", "full_at"],
                )

    return divide


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins overlapping and touching spans of each document."""
    for batch in batches:
        merged = []
        for spans in batch.column("spans").to_pylist():
            out: list[list[int]] = []
            for start, end in sorted((s["start"], s["end"]) for s in spans):
                if out and start <= out[-1][1]:
                    out[-1][1] = max(out[-1][1], end)
                else:
                    out.append([start, end])
            merged.append([{"start": a, "end": b} for a, b in out])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(merged, kind)], names=["doc", "spans"])


def _repeated(strings: DataFrame) -> DataFrame:
    """The fingerprints of ``strings`` (string, place) that stand at two places or more."""
    return (
        strings.filter("string is not null")
        .groupBy("string")
        .agg(F.min("place").alias("one"), F.max("place").alias("other"))
        .filter("one <> other")
        .select("string")
    )


def repeated_spans(documents: DataFrame, text_col: str = "text", length: int = 400, gram: int = 192) -> DataFrame:
    """(doc, spans): the bytes covered by strings of ``length`` bytes that start at two places or more.

    ``doc`` is ``document_key`` of the row. ``spans`` are disjoint byte ranges in order. Documents
    without repeats have no row.
    """
    texts = documents.select(document_key(documents, text_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    anchors = stored(
        texts.mapInArrow(
            _anchorer(length, gram), "doc long, at long, last int, lead int, bucket long, block long"
        ),
        "anchors",
    )
    places = anchors.select("bucket", "block", F.xxhash64("doc", "at").alias("place"))
    blocks = places.groupBy("bucket", "block").agg(F.min("place").alias("one"), F.max("place").alias("other"))
    blocks = stored(blocks, "blocks")
    mixed = blocks.groupBy("bucket").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("bucket")
    mixed = blocks.join(mixed, "bucket").select(
        F.col("one").alias("place"), (F.col("one") == F.col("other")).alias("single")
    )
    whole = blocks.filter("one <> other").select("bucket", "block")
    spans = anchors.join(small_side(whole), ["bucket", "block"]).select(
        "doc", F.col("at").alias("start"), (F.col("at") + F.col("last") + length).alias("end")
    )
    mixed = stored(mixed, "mixed")
    chosen = (
        anchors.withColumn("place", F.xxhash64("doc", "at"))
        .join(small_side(mixed), "place")
        .select("doc", "at", "last", "lead", "single")
        .distinct()
    )
    chosen = stored(chosen, "chosen")
    around = F.substring(F.col("text").cast("binary"), (F.col("at") + 1).cast("int"), F.col("last") + length)
    contexts = stored(
        texts.join(small_side(chosen), "doc")
        .select("doc", "at", "lead", "single", F.lit(0).alias("first"), "last", around.alias("around"))
        .dropDuplicates(["doc", "at"]),
        "contexts",
    )
    runs = contexts
    for width in (16, 1):
        cells = stored(
            runs.mapInArrow(
                _divider(length, width),
                "doc long, at long, lead int, single boolean, first int, last int,"
                " core long, core_at int, full long, full_at int",
            ),
            "cells",
        )
        core = cells.select(F.col("core").alias("string"), F.xxhash64("doc", F.col("at") + F.col("core_at")).alias("place"))
        full = cells.select(F.col("full").alias("string"), F.xxhash64("doc", F.col("at") + F.col("full_at")).alias("place"))
        cells = cells.join(_repeated(core).withColumnRenamed("string", "core"), "core")
        settled = _repeated(full).select(F.col("string").alias("full"), F.lit(True).alias("settled"))
        cells = stored(cells.join(settled, "full", "left"), "cells")
        spans = spans.unionByName(
            cells.filter("single and settled").select(
                "doc", (F.col("at") + F.col("first")).alias("start"), (F.col("at") + F.col("last") + length).alias("end")
            )
        )
        if width > 1:
            still_mixed = cells.filter("single and settled is null").select("core").distinct()
            kept = cells.join(still_mixed, "core")
            runs = kept.select("doc", "at", "first", "last").join(
                contexts.select("doc", "at", "lead", "single", "around"), ["doc", "at"]
            )
    grouped = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return grouped.mapInArrow(_merge, "doc long, spans array<struct<start:long,end:long>>")


def document_key(documents: DataFrame, text_col: str = "text") -> F.Column:
    """A hash of all columns that tells documents apart; rows alike in every column are one document."""
    return row_hash([*[F.col(f"`{c}`") for c in documents.columns if c != text_col], F.col(text_col).cast("string")], documents)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for text, spans in zip(batch.column("kept"), batch.column("spans").to_pylist(), strict=True):
            whole = text.as_buffer().to_pybytes() if text.is_valid else b""
            edges = [0, *(e for s in spans or [] for e in (s["start"], s["end"])), len(whole)]
            kept.append(b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append(len(whole) - len(kept[-1]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), batch.column("spans")],
            names=["row", "kept", "n_removed", "spans"],
        )


def without_repeats(documents: DataFrame, text_col: str = "text", length: int = 400, gram: int = 192) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Returns a row per input row: ``row`` (its columns except the text), ``kept`` (the bytes that are
    left, which may split a character), ``n_removed`` and ``spans`` (what was cut, as byte ranges; null
    for nothing). Strings are judged on the input, so all copies go. Null reads as an empty text;
    texts below ``length`` bytes stay whole. Rows alike in every column count as one document.
    """
    spans = stored(repeated_spans(documents, text_col, length, gram), "spans")
    rest = [F.col(f"`{c}`") for c in documents.columns if c != text_col]
    rows = documents.select(
        document_key(documents, text_col).alias("doc"),
        F.struct(*rest).alias("row"),
        F.col(text_col).cast("string").cast("binary").alias("kept"),
    ).join(small_side(spans, 2 * F.size("spans")), "doc", "left")
    shape = rows.select("row", "kept", F.lit(0).cast("long").alias("n_removed"), "spans").schema
    return rows.select("row", "kept", "spans").mapInArrow(_cut, shape)
