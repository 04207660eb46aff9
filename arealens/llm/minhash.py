"""Near-duplicate texts by SuperMinHash signatures, banding, full-set checks and union-find.

SuperMinHash gives every element a random permutation of the signature's places. The element
offers its j-th place the value j plus a random fraction, and each place keeps the smallest
offer. Because the places an element reaches are correlated in this way, estimates vary less
than with independent hashes, and a text is done once every place holds less than the next rank.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealens.llm.links import components
from arealens.llm.stages import small_side, stored
from arealens.llm.textbytes import GOLDEN, Words, mix, slices

NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
STEPS = np.arange(1, 257, dtype=np.uint64) * GOLDEN
RANK_SHIFT = np.uint64(56)
RUN = 1 << 16
SMALL_BUCKET = 32
PART = 1024
PARITY_WORDS = 8


def super_minhash(elements: np.ndarray, owner: np.ndarray, owners: int, places: int) -> np.ndarray:
    """Signatures (owners x places) of sets given as element hashes with their owner's number.

    ``places`` is at most 256. An owner without elements keeps the largest value throughout.
    Elements are taken in runs of ``RUN``, so a very long text needs no more memory than a short one.
    """
    signature = np.full((owners, places), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(elements), RUN):
        _offer(signature, elements[start : start + RUN], owner[start : start + RUN])
    return signature


def _offer(signature: np.ndarray, elements: np.ndarray, owner: np.ndarray) -> None:
    """Lower the signature's places to what ``elements`` offer."""
    places = signature.shape[1]
    order = np.tile(np.arange(places, dtype=np.uint8), (len(elements), 1))
    live = np.arange(len(elements))
    for rank in range(places):
        draw = mix(elements[live] + STEPS[rank])
        pick = rank + (draw % np.uint64(places - rank)).astype(np.int64)
        place = order[live, pick]
        order[live, pick] = order[live, rank]
        offer = (np.uint64(rank) << RANK_SHIFT) | (mix(draw) >> np.uint64(8))
        np.minimum.at(signature, (owner[live], place), offer)
        open_owner = signature.max(axis=1) >= np.uint64(rank + 1) << RANK_SHIFT if rank + 1 < places else None
        if open_owner is None or not open_owner[owner[live]].any():
            break
        live = live[open_owner[owner[live]]]


def parities(elements: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
    """For each set, PARITY_WORDS words of bits that say which places hold an odd number of elements.

    What two sets share cancels out, so they differ in at least as many elements as bits.
    """
    places = PARITY_WORDS * 64
    counts = np.bincount(owner * places + (mix(elements) % np.uint64(places)).astype(np.int64), minlength=owners * places)
    return np.packbits((counts & 1).astype(bool).reshape(owners, places), axis=1).view(np.int64)


def shingle_sets(column: pa.Array, shingle: int) -> Iterator[list[np.ndarray]]:
    """For each slice of texts, every text's sorted distinct shingle hashes.

    A text with fewer words than ``shingle`` has its whole word sequence as its one shingle.
    """
    for _, data, offsets in slices(column):
        words = Words(data, offsets, NOT_SPACE)
        grams = words.grams(shingle)
        out = []
        for first, count in zip(words.first[:-1].tolist(), words.counts.tolist(), strict=True):
            if count >= shingle:
                out.append(np.unique(grams[first : first + count - shingle + 1]))
            elif count:
                short = Words.__new__(Words)
                short.hashes = words.hashes[first : first + count]
                out.append(short.grams(count))
            else:
                out.append(np.zeros(0, np.uint64))
        yield out


def _lists(parts: list[np.ndarray], width: int) -> pa.Array:
    flat = np.concatenate(parts) if parts else np.zeros((0, width), np.int64)
    return pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * width, pa.array(flat.ravel(), pa.int64()))


def _sketcher(shingle: int, bands: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, hashes, parity = [], [], [], []
            for sets in shingle_sets(batch.column("text"), shingle):
                lengths = np.array([len(s) for s in sets])
                elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), lengths)
                signature = super_minhash(elements, owner, len(sets), bands * rows)
                parity.append(parities(elements, owner, len(sets)))
                folded = np.zeros((len(sets), bands), dtype=np.uint64)
                for row in range(rows):
                    folded = mix(folded * GOLDEN + signature[:, row::rows])
                folded = mix(folded + np.arange(bands, dtype=np.uint64))
                sizes.append(lengths)
                keys += [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                hashes.append(folded.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(np.concatenate(sizes) if sizes else [], pa.int64()),
                    pa.array(keys, pa.binary()),
                    _lists(hashes, bands),
                    _lists(parity, PARITY_WORDS),
                ],
                names=["id", "n_shingles", "set_key", "bands", "parity"],
            )

    return sketch


def _comparer(percent: int, shingle: int):
    """Compare each leader's text, which comes first, with those of the members that follow it.

    Only the leader's set and those of one slice of texts are in memory at a time.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            leads = batch.column("id").is_null().to_numpy(zero_copy_only=False)
            linked, row = np.zeros(batch.num_rows, dtype=bool), 0
            for sets in shingle_sets(batch.column("text"), shingle):
                for row, found in enumerate(sets, row):
                    if leads[row]:
                        own = found
                        continue
                    both = np.concatenate((own, found))
                    both.sort()
                    shared = int(np.count_nonzero(both[1:] == both[:-1]))
                    linked[row] = 100 * shared >= percent * (len(both) - shared)
                row += 1
            yield pa.RecordBatch.from_arrays([batch.column("leader"), batch.column("id")], names=["a", "b"]).filter(pa.array(linked))

    return compare


def _linked(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (leader, id, part) whose full sets overlap enough, as (a, b).

    A leader's text travels once for each part of its members, not once for each member.
    """
    leads = pairs.select("leader", "part").distinct()
    said = leads.join(texts.withColumnRenamed("id", "leader"), "leader").withColumn("id", F.lit(None).cast(pairs.schema["id"].dataType))
    line = said.unionByName(pairs.join(texts, "id")).repartition("leader", "part").sortWithinPartitions("leader", "part", F.asc_nulls_first("id"))
    kind = pairs.schema["id"].dataType.simpleString()
    return line.select("leader", "id", "text").mapInArrow(_comparer(percent, shingle), f"a {kind}, b {kind}")


def _most_shared(size_a: Column, parity_a: Column, size_b: Column, parity_b: Column) -> Column:
    """How many elements two sets can share at most, by their sizes and parity bits (null: by sizes)."""
    odd = [F.bit_count(F.get(parity_a, F.lit(k)).bitwiseXOR(F.get(parity_b, F.lit(k)))) for k in range(PARITY_WORDS)]
    differ = F.coalesce(reduce(Column.__add__, odd), F.lit(0))
    return F.least(size_a, size_b, (size_a + size_b - differ) / 2)


def _bucket_pairs(buckets: DataFrame, slots: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Members with their bucket's leaders (leader, id, part), and the members that led.

    All members of a small bucket lead. A large one has at most ``slots`` leaders, those that
    meet the most others, found by aggregation so that no task holds a whole bucket. The
    parity bits of two sets bound their similarity, which rules most hopeless pairs out. A leader's
    members are dealt over parts of about ``PART``.
    """
    slot = F.when(F.col("size") <= SMALL_BUCKET, F.col("id")).otherwise(F.pmod(F.xxhash64("id"), F.lit(slots)))
    leaders = (
        buckets.groupBy("bucket", slot.alias("slot"))
        .agg(F.min(F.struct((-F.col("meets")).alias("meets"), "id", "component", "n_shingles", "parity")).alias("leader"))
        .select(
            "bucket",
            F.col("leader.id").alias("leader"),
            F.col("leader.component").alias("led"),
            F.col("leader.n_shingles").alias("n_leader"),
            F.col("leader.parity").alias("parity_leader"),
        )
    )
    most_shared = _most_shared(F.col("n_shingles"), F.col("parity"), F.col("n_leader"), F.col("parity_leader"))
    pairs = (
        buckets.join(leaders, "bucket")
        .filter((F.col("component") != F.col("led")) & ((F.col("size") > SMALL_BUCKET) | (F.col("id") > F.col("leader"))))
        .filter(most_shared * 100 >= (F.col("n_shingles") + F.col("n_leader") - most_shared) * percent)
        .groupBy("leader", "id")
        .agg(F.max(F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / PART))).alias("part"))
    )
    return pairs, leaders.select("bucket", F.col("leader").alias("id"))


def _unsettled(buckets: DataFrame, led: DataFrame, reached: DataFrame) -> DataFrame:
    """What a round leaves to compare: members that have not led, in buckets of several components."""
    rest = (
        buckets.filter(F.col("size") > SMALL_BUCKET)
        .join(led, ["bucket", "id"], "left_anti")
        .drop("component")
        .join(reached, "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    split = rest.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return rest.join(split.filter("low <> high").select("bucket"), "bucket").select(buckets.columns)


def _one_link_each(reached: DataFrame) -> DataFrame:
    """Components as links from every id to its component's smallest: all that later rounds need."""
    return reached.filter("id <> component").select(F.col("id").alias("a"), F.col("component").alias("b"))


def near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 5,
    percent: int = 75,
    bands: int = 32,
    rows: int = 4,
) -> DataFrame:
    """Group texts whose sets of ``shingle`` consecutive words overlap by ``percent`` or more.

    Returns a row per input row: the id column, ``n_shingles`` (set size), ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether the id is that one). Texts with equal
    sets are one class. Classes that share a signature band are compared on their full sets, the members
    of a large bucket by way of leaders; a pair at the threshold of 0.75 shares no band with a chance
    of about 5 in a million.

    Null and empty texts have no shingles and link with nothing. Rows that repeat an id count as
    one document. A row without an id is kept and has no component. Other columns are ignored.
    """
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    sketches = stored(
        source.mapInArrow(
            _sketcher(shingle, bands, rows), f"id {id_type}, n_shingles long, set_key binary, bands array<long>, parity array<long>"
        ),
        "sketches",
    )
    named = sketches.filter("set_key is not null and id is not null")
    classes = named.groupBy("set_key").agg(F.min("id").alias("class"))
    classed = stored(named.select("id", "set_key").join(classes, "set_key").select("id", "class"), "classes")
    placed = stored(
        named.join(classed.filter("id = class").select("id").distinct(), "id").select("id", F.explode("bands").alias("bucket")),
        "buckets",
    )
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    shared = stored(placed.join(sizes, "bucket").distinct(), "buckets")
    meets = shared.groupBy("id").agg(F.sum("size").alias("meets"))
    measured = meets.join(sketches.select("id", "n_shingles", "parity").dropDuplicates(["id"]), "id")
    wanted = small_side(meets.select("id"))
    texts = stored(source.join(wanted, "id").dropDuplicates(["id"]), "texts")
    parity = F.when(F.col("size") > SMALL_BUCKET, F.col("parity"))
    buckets = shared.join(measured, "id").withColumns({"component": F.col("id"), "parity": parity})
    buckets = stored(buckets, "buckets")

    links = classed.filter("id <> class").select(F.col("id").alias("a"), F.col("class").alias("b"))
    reached, slots = None, 1
    while not buckets.isEmpty():
        pairs, led = _bucket_pairs(buckets, slots, percent)
        checked = stored(_linked(stored(pairs, "pairs"), texts, shingle, percent), "links")
        if reached is None or not checked.isEmpty():
            reached = components(checked if reached is None else checked.unionByName(_one_link_each(reached)))
        buckets = stored(_unsettled(buckets, led, reached), "buckets")
        slots *= 64
    if reached is not None:
        links = links.unionByName(_one_link_each(reached))
    reached = components(links)
    return (
        sketches.join(reached.withColumnRenamed("component", "component_id"), "id", "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            "component_id",
            F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )
