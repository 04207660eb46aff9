"""License notices in texts, also slightly altered ones.

A notice may differ from its known wording by a few letters. Cut into one more piece than the
differences allowed, it keeps at least one piece intact, so exact pieces, searched for all at
once, lead to every place worth a look. There a bounded-error match decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Known wordings and what they stand for. Words in capitals and numbers tell licenses apart, so they must stand unchanged.
NOTICES = {
    "under the MIT license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license version 2": "apache-2",
    "CC BY NC": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "GNU general public license version 2": "gpl-2",
    "GNU general public license version 3": "gpl-3",
    "GNU lesser general public license": "lgpl",
    "GNU affero general public license": "agpl",
    "mozilla public license version 2": "mpl-2",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "released into the public domain": "public-domain",
}
LETTERS_PER_ERROR = 12
FOLDED = bytes(b + 32 if 65 <= b < 91 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
FOUND = pa.struct(
    [("label", pa.string()), ("notice", pa.string()), ("word", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("errors", pa.int64()), ("score", pa.float64())]
)


class _Notice(NamedTuple):
    text: str
    label: str
    errors: int
    fixed: list[str]
    pattern: regex.Pattern


class Finder:
    """Finds all notices of a list in one text after another."""

    def __init__(self, notices: dict[str, str]):
        self.notices = []
        seeds: dict[str, list[tuple[int, int]]] = {}
        for wording, label in notices.items():
            text = wording.lower()
            errors = len(text) // LETTERS_PER_ERROR
            fixed = [f" {w.lower()} " for w in wording.split() if w.isupper() or w.isdigit()]
            pattern = regex.compile(f"(?b)(?<= )(?:{regex.escape(text, special_only=True)}){{e<={errors}}}(?= )")
            cuts = [len(text) * k // (errors + 1) for k in range(errors + 2)]
            for start, end in zip(cuts, cuts[1:]):
                seeds.setdefault(text[start:end], []).append((len(self.notices), end))
            self.notices.append(_Notice(text, label, errors, fixed, pattern))
        self.seeds = ahocorasick.Automaton()
        for piece, places in seeds.items():
            self.seeds.add_word(piece, places)
        self.seeds.make_automaton()

    def places(self, said: str) -> list[tuple[int, int, int, int]]:
        """(start, end, errors, notice) in ``said``, a text's words with a space before, between and after them.

        All exact places are kept. Of altered ones that overlap a better place, the better one stays.
        """
        exact, near, seen = set(), set(), set()
        for last, places in self.seeds.iter(said):
            for number, end in places:
                start = last + 1 - end
                if (number, start) in seen:
                    continue
                seen.add((number, start))
                notice = self.notices[number]
                stop = start + len(notice.text)
                if start > 0 and said[start - 1 : stop + 1] == f" {notice.text} ":
                    exact.add((start, stop, 0, number))
                elif notice.errors:
                    first = max(0, start - notice.errors - 1)
                    hit = notice.pattern.search(said[first : stop + notice.errors + 1])
                    if hit and all(w in f" {hit[0]} " for w in notice.fixed):
                        near.add((first + hit.start(), first + hit.end(), sum(hit.fuzzy_counts), number))
        if near:
            taken = np.zeros(len(said), dtype=bool)
            for start, end, *_ in exact:
                taken[start:end] = True
            for place in sorted(near, key=lambda p: (p[2], p[0], p[1], p[3])):
                if not taken[place[0] : place[1]].any():
                    taken[place[0] : place[1]] = True
                    exact.add(place)
        return sorted(exact)

    def __call__(self, text: bytes) -> tuple[int, list[dict]]:
        """The number of words of a UTF-8 text, and its notices."""
        folded = np.frombuffer(b" " + text.translate(FOLDED) + b" ", dtype=np.uint8)
        space = folded == 32
        begins = np.flatnonzero(space[:-1] & ~space[1:])
        said = folded[np.append(~(space[:-1] & space[1:]), True)].tobytes().decode("latin-1")
        places = self.places(said)
        if not places:
            return len(begins), []
        ends = np.flatnonzero(~space[:-1] & space[1:])
        gaps = np.flatnonzero(np.frombuffer(said.encode("latin-1"), dtype=np.uint8) == 32)
        found = []
        for start, end, errors, number in places:
            notice = self.notices[number]
            first, last = np.searchsorted(gaps, [start, end]) - 1
            found.append({
                "label": notice.label, "notice": notice.text, "word": int(first), "start": int(begins[first]), "end": int(ends[last]),
                "errors": errors, "score": 1 - errors / len(notice.text),
            })
        return len(begins), found


def license_notices(documents: DataFrame, text_col: str = "text", notices: dict[str, str] = NOTICES) -> DataFrame:
    """Find license notices in every text: (row, n_words, found).

    Words are runs of digits, letters and non-ASCII characters, with A-Z as a-z; what stands between them
    doesn't matter. One difference is allowed for every 12 letters of a notice, but its words in capitals and
    its numbers must be there. ``row`` has all input columns. ``found`` lists, in text order, ``label``, the
    known wording (``notice``), the number of its first ``word`` (from 0), its ``start`` and ``end`` as bytes of
    the UTF-8 text, ``errors`` and a ``score`` of 1 for an exact notice and less with every error.

    Null and empty texts have no words and no notices. Repeated rows each get their result. A long text is
    searched as a whole, in time and memory proportional to its length.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(notices)
        for batch in batches:
            results = [finder(text.as_py() or b"") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([n for n, _ in results], pa.int64()), pa.array([f for _, f in results], pa.list_(FOUND))],
                names=["row", "n_words", "found"],
            )

    packed = documents.select(F.struct("*").alias("row"), F.col(text_col).cast("string").cast("binary").alias("text"))
    kind = "array<struct<label:string,notice:string,word:long,start:long,end:long,errors:long,score:double>>"
    shape = packed.select("row", F.lit(0).cast("long").alias("n_words"), F.lit(None).cast(kind).alias("found")).schema
    return packed.mapInArrow(scan, shape)
