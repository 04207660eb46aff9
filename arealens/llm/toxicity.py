"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.llm.language import FOLD
from arealens.llm.stages import whole_rows
from arealens.llm.textbytes import GOLDEN, slices, text_of

LENGTHS = (5, 6, 7, 8)
COUNT_BITS = 22
FILTER_BITS = 20
Model = tuple[np.ndarray, np.ndarray, float]


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, key) of every n-gram within a word and its surrounding spaces.

    A text is read as if a space stood before and after it. Keys hold the bytes themselves.
    """
    texts = len(offsets) - 1
    padded = np.full(len(data) + 2 * texts, 0x20, dtype=np.uint8)
    owner = np.repeat(np.arange(texts), np.diff(offsets) + 2)
    padded[np.arange(len(data)) + 2 * np.repeat(np.arange(texts), np.diff(offsets)) + 1] = FOLD[data]
    letters = padded != 0x20
    wide = padded.astype(np.uint64)
    for length in LENGTHS:
        size = len(padded) - length + 1
        if size <= 0:
            continue
        key = np.full(size, length << 3 & 0xFF, dtype=np.uint64) if length < 8 else np.zeros(size, np.uint64)
        inner = np.ones(size, dtype=bool)
        for k in range(length):
            key = key << np.uint64(8) | wide[k : k + size]
            if 0 < k < length - 1:
                inner &= letters[k : k + size]
        at = np.flatnonzero(inner & (owner[:size] == owner[length - 1 :]))
        yield owner[at], key[at]


def _slot(keys: np.ndarray, bits: int) -> np.ndarray:
    return ((keys * GOLDEN) >> np.uint64(64 - bits)).astype(np.int64)


def _once(owner: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram once per text."""
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (keys[1:] != keys[:-1])
    return owner[new], keys[new]


def _ratios(texts: pa.Array, toxic: np.ndarray, features: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that tell the classes apart best, and their log-count ratios.

    A first pass counts texts per hashed n-gram; only n-grams in slots where ``least`` toxic texts
    meet are then counted exactly.
    """
    rough = np.zeros(1 << COUNT_BITS, dtype=np.int32)
    for row, data, offsets in slices(texts):
        for owner, keys in _grams(data, offsets):
            rough += np.bincount(_slot(keys[toxic[row + owner]], COUNT_BITS), minlength=len(rough)).astype(np.int32)
    found, marks = [np.zeros(0, np.uint64)], [np.zeros((2, 0), np.int32)]
    for row, data, offsets in slices(texts):
        for owner, keys in _grams(data, offsets):
            often = rough[_slot(keys, COUNT_BITS)] >= least
            owner, keys = _once(owner[often], keys[often])
            unique, place = np.unique(keys, return_inverse=True)
            sides = np.stack([np.bincount(place, ~toxic[row + owner], len(unique)), np.bincount(place, toxic[row + owner], len(unique))])
            found.append(unique)
            marks.append(sides.astype(np.int32))
    keys, place = np.unique(np.concatenate(found), return_inverse=True)
    clean = np.bincount(place, np.concatenate([m[0] for m in marks]), len(keys))
    bad = np.bincount(place, np.concatenate([m[1] for m in marks]), len(keys))
    n_bad, n_clean = toxic.sum(), (~toxic).sum()
    ratio = np.log((bad + 0.5) / (n_bad + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    sureness = np.abs(ratio) / np.sqrt(1 / (bad + 0.5) + 1 / (clean + 0.5))
    chosen = np.flatnonzero((bad >= least) & (sureness >= 4))
    chosen = np.sort(chosen[np.argsort(-sureness[chosen], kind="stable")[:features]])
    return keys[chosen], ratio[chosen]


def _present(texts: pa.Array, keys: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice: first row, number of texts, and (text, feature) pairs present in them."""
    marked = np.zeros(1 << FILTER_BITS, dtype=bool)
    marked[_slot(keys, FILTER_BITS)] = True
    for row, data, offsets in slices(texts):
        owners, features = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for owner, grams in _grams(data, offsets) if len(keys) else ():
            maybe = np.flatnonzero(marked[_slot(grams, FILTER_BITS)])
            at = np.minimum(np.searchsorted(keys, grams[maybe]), len(keys) - 1)
            same = keys[at] == grams[maybe]
            owners.append(owner[maybe][same])
            features.append(at[same])
        owner, feature = _once(np.concatenate(owners), np.concatenate(features))
        yield row, len(offsets) - 1, owner, feature


def fit(texts: pa.Array, toxic: np.ndarray, features: int = 2048, least: int = 5, penalty: float = 1.0) -> Model:
    """Logistic regression over n-gram presence times log-count ratio: keys, weights and bias.

    With one class only, the model has no features and its bias gives that class's share.
    """
    bias = float(np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 0.5)))
    if toxic.all() or not toxic.any():
        return np.zeros(0, np.uint64), np.zeros(0), bias
    keys, ratio = _ratios(texts, toxic, features, least)
    present = np.zeros((len(toxic), len(keys)), dtype=np.float32)
    for row, _, owner, feature in _present(texts, keys):
        present[row + owner, feature] = ratio[feature]
    weights, momentum = np.zeros(len(keys), np.float32), np.zeros(len(keys), np.float32)
    curve = 0.25 * max(1.0, float(np.linalg.norm(present, axis=0) @ np.linalg.norm(present, axis=0))) if len(keys) else 1.0
    probe = np.ones(len(keys), np.float32)
    for _ in range(20 if len(keys) else 0):
        probe = present.T @ (present @ probe)
        curve = float(np.linalg.norm(probe))
        probe /= max(curve, 1e-9)
    step = 1 / (0.25 * curve + penalty + 0.25 * len(toxic))
    drift = 0.0
    for turn in range(600):
        ahead, ahead_bias = weights + momentum * turn / (turn + 3), bias + drift * turn / (turn + 3)
        error = 1 / (1 + np.exp(-(present @ ahead + ahead_bias))) - toxic
        new = ahead - step * (present.T @ error + penalty * ahead)
        new_bias = ahead_bias - step * float(error.sum())
        momentum, drift, weights, bias = new - weights, new_bias - bias, new, new_bias
    return keys, weights * ratio, bias


def train(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 6000,
    longest: int = 32_768,
) -> Model:
    """Fit on at most ``sample`` labelled texts of up to ``longest`` characters, picked by id hash.

    The two bounds hold the training data in the driver's memory; scoring covers every text whole.
    """
    marks = labels.filter("toxic is not null").groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").alias("toxic"))
    marks = marks.orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = texts.join(F.broadcast(marks), "id").filter(F.length("text") <= longest)
    table = rows.select("id", "text", (F.col("toxic") == 1).alias("toxic")).dropDuplicates(["id"]).orderBy("id").toArrow()
    table = table.combine_chunks()
    texts = pa.chunked_array(table["text"].chunks, pa.string()).combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    return fit(texts, np.array(table["toxic"].to_pylist(), dtype=bool))


def score(documents: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """(row, score): every document's columns and the likelihood, 0 to 1, that it is toxic.

    Null and empty texts have no n-grams and get the score of the bias alone.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, weights, bias = held.value
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for row, size, owner, feature in _present(text_of(batch, text_col), keys):
                total = np.bincount(owner, weights[feature], size) if len(owner) else np.zeros(size)
                scores[row : row + size] = 1 / (1 + np.exp(-np.clip(total + bias, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores)], names=["row", "score"])

    packed = whole_rows(documents, text_col)
    return packed.mapInArrow(rate, packed.select("row", F.lit(0.0).alias("score")).schema)
