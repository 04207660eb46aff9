"""SentencePiece ids by streaming Viterbi search, and texts back from ids."""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.llm.stages import whole_rows
from arealens.llm.textbytes import text_of

SPACE = "▁"
REMEMBERED = 300_000
SHORT = 64
STEP = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 20
COMMIT_EVERY = 256
Vocabulary = dict[str, object]


def vocabulary(model_file: str | None = None) -> Vocabulary:
    """Pieces, scores and byte pieces of a SentencePiece model file, as plain data.

    Defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names. The model needs byte
    pieces, which spell every character that no piece covers. A BPE model scores pieces by merge
    rank; Zipf's law turns ranks into the log-likelihoods that the search adds up.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces, octets = {}, {}
    for number in range(model.get_piece_size()):
        piece = model.id_to_piece(number)
        if model.is_byte(number):
            octets[int(piece[3:5], 16)] = number
        elif not (model.is_control(number) or model.is_unknown(number) or model.is_unused(number)):
            pieces[piece] = (model.get_score(number), number)
    if all(score == int(score) for score, _ in pieces.values()):
        total = math.log(sum(1 / (1 - score) for score, _ in pieces.values()))
        pieces = {piece: (-math.log(1 - score) - total, number) for piece, (score, number) in pieces.items()}
    if len(octets) < 256:
        raise ValueError("the model has no byte pieces, so some texts could not be restored")
    inner = any(SPACE in piece.lstrip(SPACE) for piece in pieces)
    used = {c for piece in pieces if len(piece) > 1 for c in piece}
    return {
        "pieces": pieces,
        "octets": octets,
        "longest": max(map(len, pieces), default=1),
        "apart": None if inner else "".join(c for c in "\n\r\t" if c not in used),
        "byte_score": min((score for score, _ in pieces.values()), default=0.0) - 10,
    }


def best_pieces(text: str, known: Vocabulary) -> list[int]:
    """The ids of the highest-scoring split of ``text`` into pieces.

    Only boundaries that a piece can still start from are open. Now and then the paths behind them
    are followed back to the last boundary that all share; the ids up to it are final, and the
    search forgets what lies before.
    """
    pieces, octets, longest = known["pieces"], known["octets"], known["longest"]
    get = pieces.get
    ids: list[int] = []
    best: dict[int, tuple[float, int, tuple[int, ...]]] = {0: (0.0, -1, ())}
    settled = 0
    for end in range(1, len(text) + 1):
        score, top = -math.inf, None
        for start in range(max(settled, end - longest), end):
            found = get(text[start:end])
            if found is not None and best[start][0] + found[0] > score:
                score, top = best[start][0] + found[0], (start, (found[1],))
        character = text[end - 1]
        if character not in pieces:
            spelled = tuple(octets[b] for b in character.encode("utf-8", "replace"))
            whole = best[end - 1][0] + known["byte_score"] * len(spelled)
            if whole > score:
                score, top = whole, (end - 1, spelled)
        best[end] = (score, *top)
        if end - settled >= COMMIT_EVERY + longest or end == len(text):
            open_ends = {end} if end == len(text) else set(range(end - longest + 1, end + 1))
            while len(open_ends) > 1:
                last = max(open_ends)
                open_ends.remove(last)
                open_ends.add(best[last][1])
            common = open_ends.pop()
            steps, at = [], common
            while at > settled:
                steps.append(best[at][2])
                at = best[at][1]
            for step in reversed(steps):
                ids.extend(step)
            if common > settled:
                score = best[common][0]
                best = {at: (kept[0] - score, *kept[1:]) for at, kept in best.items() if at >= common}
                settled = common
    return ids


def _segments(known: Vocabulary) -> re.Pattern[str]:
    """Stretches that no piece reaches across, so every path has a boundary between them."""
    apart = known["apart"]
    if apart is None:
        return re.compile(r".+", re.DOTALL)
    return re.compile(f"{SPACE}*[^{SPACE}{apart}]+|{SPACE}+" + (f"|[{apart}]" if apart else ""))


def _table(known: Vocabulary) -> tuple:
    """The pieces by hash, for searching many stretches at once: hashes, scores, ids, a first filter
    and the longest size."""
    hashes = []
    for piece in known["pieces"]:
        total = 0
        for character in piece:
            total = (total * int(STEP) + ord(character) + 1) % (1 << 64)
        hashes.append(total)
    hashes = np.array(hashes, dtype=np.uint64)
    order = np.argsort(hashes)
    scores, ids = (np.array(column)[order] for column in zip(*known["pieces"].values(), strict=True))
    marked = np.zeros(1 << FILTER_BITS, dtype=bool)
    marked[hashes >> np.uint64(64 - FILTER_BITS)] = True
    return hashes[order], scores, ids.astype(np.int32), marked, known["longest"]


def best_pieces_of_many(stretches: list[str], table: tuple) -> list[array]:
    """``best_pieces`` for short stretches whose every character is a piece, one column of characters at a time."""
    hashes, scores, ids, marked, longest = table
    stretches_order = sorted(range(len(stretches)), key=lambda k: -len(stretches[k]))
    lengths = np.array([len(stretches[k]) for k in stretches_order])
    widest = int(lengths[0])
    letters = np.array([stretches[k] for k in stretches_order], dtype=f"<U{widest}").view(np.uint32).reshape(-1, widest)
    best = np.full((len(lengths), widest + 1), -np.inf)
    best[:, 0] = 0
    taken = np.zeros((len(lengths), widest + 1), dtype=np.int32)
    piece = np.zeros((len(lengths), widest + 1), dtype=np.int32)
    tails: list[np.ndarray] = []
    for end in range(1, widest + 1):
        live = int(np.searchsorted(-lengths, -end, side="right"))
        letter = letters[:live, end - 1].astype(np.uint64) + np.uint64(1)
        tails = [letter, *(tail[:live] * STEP + letter for tail in tails[: longest - 1])]
        for size, tail in enumerate(tails, 1):
            maybe = np.flatnonzero(marked[tail >> np.uint64(64 - FILTER_BITS)])
            at = np.minimum(np.searchsorted(hashes, tail[maybe]), len(hashes) - 1)
            same = hashes[at] == tail[maybe]
            maybe, at = maybe[same], at[same]
            total = best[maybe, end - size] + scores[at]
            better = total >= best[maybe, end]
            maybe, at = maybe[better], at[better]
            best[maybe, end], taken[maybe, end], piece[maybe, end] = total[better], size, ids[at]
    out = np.zeros((len(lengths), widest), dtype=np.int32)
    at, rows, filled = lengths.copy(), np.arange(len(lengths)), np.full(len(lengths), widest)
    while len(rows):
        filled[rows] -= 1
        out[rows, filled[rows]] = piece[rows, at[rows]]
        at[rows] -= taken[rows, at[rows]]
        rows = rows[at[rows] > 0]
    result: list[array] = [array("i")] * len(stretches)
    for row, (k, first) in enumerate(zip(stretches_order, filled.tolist(), strict=True)):
        result[k] = array("i", out[row, first:].tobytes())
    return result


def encoder(known: Vocabulary):
    """A function from texts to their ids that remembers short stretches, since words recur.

    A space is written as the space mark, with one more in front of the text. A space mark that the
    text itself holds is spelled in bytes, so decoding restores every text exactly.
    """
    cut, table = _segments(known), _table(known)
    characters = {piece for piece in known["pieces"] if len(piece) == 1}
    own_mark = array("i", [known["octets"][b] for b in SPACE.encode()])
    seen: dict[str, array] = {}

    def encode(texts: list[str]) -> list[array]:
        cuts = [
            [
                cut.findall((SPACE if not number else "") + part.replace(" ", SPACE))
                for number, part in enumerate(text.split(SPACE))
            ]
            if text
            else []
            for text in texts
        ]
        new = {stretch for text in cuts for part in text for stretch in part if stretch not in seen}
        if len(seen) + len(new) > REMEMBERED:
            seen.clear()
            new = {stretch for text in cuts for part in text for stretch in part}
        plain = [stretch for stretch in new if len(stretch) <= SHORT and characters.issuperset(stretch)]
        if plain:
            seen.update(zip(plain, best_pieces_of_many(plain, table), strict=True))
        for stretch in new.difference(plain):
            seen[stretch] = array("i", best_pieces(stretch, known))
        out = []
        for text in cuts:
            ids = array("i")
            for number, part in enumerate(text):
                if number:
                    ids.extend(own_mark)
                for stretch in part:
                    ids.extend(seen[stretch])
            out.append(ids)
        for stretch in [stretch for stretch in new if len(stretch) > SHORT]:
            del seen[stretch]
        return out

    return encode


def decoder(known: Vocabulary):
    """A function from ids to their text; ids that the vocabulary lacks say nothing."""
    spoken = {number: piece.replace(SPACE, " ").encode() for piece, (_, number) in known["pieces"].items()}
    spoken |= {number: bytes([octet]) for octet, number in known["octets"].items()}

    def decode(ids: list[int] | np.ndarray) -> str:
        said = b"".join([spoken.get(i, b"") for i in ids])
        return said[1:].decode("utf-8", "replace") if said.startswith(b" ") else said.decode("utf-8", "replace")

    return decode


def encode(documents: DataFrame, model_file: str | None = None, text_col: str = "text") -> DataFrame:
    """(row, ids): every document's columns and the piece ids of its whole text.

    A null text has null ids, an empty one none.
    """
    held = documents.sparkSession.sparkContext.broadcast(vocabulary(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(held.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                flat, ends, missing = array("i"), [0], []
                texts = text_of(part, text_col).to_pylist()
                for text, found in zip(texts, encode_texts([t or "" for t in texts]), strict=True):
                    missing.append(text is None)
                    flat.extend(found)
                    ends.append(len(flat))
                values = pa.array(np.frombuffer(flat, dtype=np.int32) if flat else np.zeros(0, np.int32))
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=pa.array(missing, pa.bool_()))
                yield pa.RecordBatch.from_arrays([part.column("row"), ids], names=["row", "ids"])

    packed = whole_rows(documents, text_col)
    return packed.mapInArrow(run, packed.select("row", F.lit(None).cast("array<int>").alias("ids")).schema)


def decode(encoded: DataFrame, model_file: str | None = None, ids_col: str = "ids") -> DataFrame:
    """(row, text): every row's columns and the text that its ids spell; null ids give null."""
    held = encoded.sparkSession.sparkContext.broadcast(vocabulary(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_ids = decoder(held.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [decode_ids(ids.values.to_numpy()) if ids.is_valid else None for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    packed = encoded.select(F.struct("*").alias("row"), F.col(ids_col).alias("ids"))
    return packed.mapInArrow(run, packed.select("row", F.lit(None).cast("string").alias("text")).schema)
