"""Array views of text columns: bytes, words and rolling fingerprints of whole batches.

Everything here works inside one task on one Arrow batch. Texts are handled as UTF-8 bytes in
slices of whole documents, so the arrays stay small however many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# A step holds some twenty arrays of 8 bytes for each byte of a slice, in every Python worker.
SLICE_BYTES = 1 << 18
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD1342543DE82EF95
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.ones(size, dtype=np.uint64)
    done = 1
    while done < size:
        step = min(done, size - done)
        out[done : done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64))
        done += step
    return out


POWERS: dict[str, np.ndarray] = {}


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling base and of its inverse, modulo 2^64; kept for the next slice."""
    if size > len(POWERS.get("up", ())):
        POWERS["up"] = _powers(BASE, size)
        POWERS["down"] = _powers(pow(BASE, -1, 1 << 64), size)
    return POWERS["up"], POWERS["down"]


def text_of(batch: pa.RecordBatch, text_col: str) -> pa.Array:
    """The texts of a batch of ``whole_rows``."""
    return batch.column("text") if "text" in batch.schema.names else batch.column("row").field(text_col)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of whole texts of about ``limit`` bytes.

    A null reads as an empty text. A text longer than ``limit`` is a slice of its own.
    """
    raw_bytes = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
    column = column.cast(pa.large_binary() if raw_bytes else pa.large_string())
    column = column.fill_null(b"" if raw_bytes else "")
    if not len(column):
        return
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


class Words:
    """The words of a slice: byte spans, the text each belongs to, and 64-bit hashes.

    ``inside`` marks the byte values that words are made of. Words never cross texts.
    Letters A-Z count as a-z in the hashes.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, inside: np.ndarray):
        size = len(data)
        mask = inside[data]
        begins = mask.copy()
        begins[1:] &= ~mask[:-1]
        finishes = mask.copy()
        finishes[:-1] &= ~mask[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < size)]
        begins[edges] = mask[edges]
        finishes[edges - 1] = mask[edges - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(finishes) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(offsets) - 1), self.counts)
        rolling = Rolling(LOWER[data])
        self.hashes = rolling.of(self.starts, self.ends)

    def grams(self, length: int) -> np.ndarray:
        """Hashes of ``length`` consecutive words from each word on; the last ones run short."""
        size = len(self.hashes) - length + 1
        if size <= 0:
            return np.zeros(0, np.uint64)
        out = np.full(size, np.uint64(length), dtype=np.uint64)
        for k in range(length):
            out *= np.uint64(BASE)
            out += self.hashes[k : k + size]
        return mix(out)

    def whole(self, length: int, size: int) -> np.ndarray:
        """For the first ``size`` words, whether ``length`` words from there lie in one text."""
        return self.text[:size] == self.text[length - 1 : length - 1 + size]


class Rolling:
    """Fingerprints of any byte span of a slice from one running sum."""

    def __init__(self, data: np.ndarray):
        size = max(SLICE_BYTES, 1 << int(len(data)).bit_length())
        up, self.down = powers(size)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[data] * up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))
