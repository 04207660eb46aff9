"""Language identification by error-correcting output codes over byte trigrams."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealens.llm.textbytes import LOWER, slices

BUCKETS = 4096
UNDETERMINED = "und"
FOLD = LOWER.copy()
FOLD[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 for each language, any two of which differ in many places.

    Up to seven languages have every way to split them in two; more have random splits, about
    fifteen for each doubling of their number.
    """
    if languages <= 7:
        splits = [(1, *rest) for rest in itertools.product((-1, 1), repeat=max(0, languages - 1)) if -1 in rest]
        return np.array(splits or [(1,) * languages], dtype=np.int8).T
    chance = np.random.default_rng(languages)
    width = 15 * int(np.ceil(np.log2(languages)))
    splits = chance.permuted(np.where(np.arange(languages) % 2, 1, -1) * np.ones((width, 1), int), axis=1)
    return splits.T.astype(np.int8)


def _trigrams(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Trigram counts of each text, as (first row, texts x buckets)."""
    for row, data, offsets in slices(column):
        texts = len(offsets) - 1
        data = FOLD[data].astype(np.uint32)
        if len(data) < 3:
            yield row, np.zeros((texts, BUCKETS))
            continue
        grams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(20)
        owner = np.repeat(np.arange(texts), np.diff(offsets))
        same = owner[:-2] == owner[2:]
        for first in range(0, texts, 256):
            part = same & (owner[:-2] >= first) & (owner[:-2] < first + 256) if texts > 256 else same
            size = min(256, texts - first)
            flat = np.bincount((owner[:-2][part] - first) * BUCKETS + grams[part], minlength=size * BUCKETS)
            yield row + first, flat.reshape(size, BUCKETS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), dtype=object)
        for row, counts in _trigrams(batch.column("text")):
            for language in set(languages[row : row + len(counts)]):
                mine = languages[row : row + len(counts)] == language
                totals[language] = totals.get(language, 0) + counts[mine].sum(axis=0)
    for language, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(used), pa.string()), pa.array(used), pa.array(counts[used].astype(np.int64))],
            names=["lang", "bucket", "seen"],
        )


def train(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """Learn from every text with a language: the languages, and a weight per trigram and code bit.

    Each bit's classifier is a naive Bayes model of the languages on either side of its split, so one
    pass of counting trains them all. The driver receives one count per language and bucket.
    """
    rows = (
        labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
        .filter("lang is not null and text is not null")
        .mapInArrow(_count, "lang string, bucket long, seen long")
        .groupBy("lang", "bucket")
        .agg(F.sum("seen").alias("seen"))
        .collect()
    )
    languages = sorted({r["lang"] for r in rows})
    number = {language: k for k, language in enumerate(languages)}
    counts = np.zeros((len(languages), BUCKETS))
    for language, bucket, seen in rows:
        counts[number[language], bucket] = seen
    share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    bits = codewords(len(languages)).T
    weights = [np.log(share[b > 0].mean(axis=0)) - np.log(share[b < 0].mean(axis=0)) for b in bits if (b < 0).any()]
    return languages, np.array(weights).reshape(-1, BUCKETS).T


def predict(documents: DataFrame, model: tuple[list[str], np.ndarray], text_col: str = "text", unsure: float = 0.6) -> DataFrame:
    """Add the nearest language of every text: (row, lang_pred, score, ambiguous).

    Each bit gives a margin, and a language's loss is the sum of logistic losses of its codeword.
    ``score`` is the share of the nearest language among all, ``ambiguous`` marks scores below
    ``unsure``. A text that is null or has no letter, or a model that saw no language, gives ``und``
    and 0.
    """
    languages, weights = model
    codes = codewords(len(languages))[:, : weights.shape[1]] if languages else np.zeros((0, 0))
    held = documents.sparkSession.sparkContext.broadcast((languages, weights, codes))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, codes = held.value
        for batch in batches:
            names, scores = [], []
            lettered = np.array(batch.column("lettered").to_pylist(), dtype=bool)
            for row, counts in _trigrams(batch.column("text")):
                if not languages:
                    names += [UNDETERMINED] * len(counts)
                    scores += [0.0] * len(counts)
                    continue
                margins = counts @ weights / np.sqrt(np.maximum(counts.sum(axis=1, keepdims=True), 1))
                losses = np.logaddexp(0, -margins[:, None, :] * codes).sum(axis=2)
                near = np.exp(losses.min(axis=1, keepdims=True) - losses)
                best = losses.argmin(axis=1)
                known = lettered[row : row + len(counts)]
                names += [languages[b] if k else UNDETERMINED for b, k in zip(best.tolist(), known, strict=True)]
                scores += np.where(known, 1 / near.sum(axis=1), 0.0).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["row", "lang_pred", "score"],
            )

    text = F.col(text_col).cast("string")
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    rest = [F.col(f"`{c}`") for c in documents.columns if c != text_col]
    packed = documents.select(F.struct(*rest).alias("row"), text.alias("text"), lettered.alias("lettered"))
    shape = packed.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return packed.mapInArrow(decode, shape).withColumn("ambiguous", F.col("score") < unsure)


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all ids, chosen by checksum, that no model here learns from."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 5 == 0
