"""Exact encoding with a merge-type SentencePiece vocabulary, by backtracking over longest matches.

A merge-type (BPE) tokenizer merges the best adjacent pair again and again. The same result follows from a
search: a sequence of pieces is the encoding of a text exactly when each adjacent pair of pieces would stay
apart if the two were merged from scratch. So the encoder takes the longest piece at each position (found by
one Aho-Corasick pass), checks it against the piece before it, falls back to shorter pieces, and steps back
when none fits; positions that turned out to be dead ends are kept in a bitfield and never tried again.

No piece of these vocabularies continues past the start of a word or joins letters to other characters, so a
text falls into independent parts. Each Spark task keeps the encodings of recent parts in a bounded cache.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.llm.common import BoundedCache, int_lists, tokenizer_file

SPACE = "\u2581"  # how the vocabulary writes a space
# Letters, or a run without letters, each with the spaces before it: no piece crosses from one part to the next.
PARTS = re.compile(rf"{SPACE}*(?:[^\W\d_¹²³]+|(?:[\d_¹²³]|[^\w{SPACE}])+)|{SPACE}+")
NEVER = 1 << 60


class PieceEncoder:
    """Encodes texts as the sentencepiece library does for the same model file (merge type, byte fallback)."""

    def __init__(self, model_file: str, cached_parts: int = 600_000):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if sp.normalize("a") != SPACE + "a":
            raise ValueError("the model must mark word starts with a leading space")
        plain = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        self.ids = {sp.id_to_piece(i): i for i in plain}
        if not all(PARTS.fullmatch(p) for p in self.ids):
            raise ValueError("a piece of this vocabulary runs across words, or from letters to other characters")
        # Merge order: the higher a piece's score, the earlier it is made.
        self.rank = {p: -sp.get_score(i) for p, i in self.ids.items()}
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.matcher = ahocorasick.Automaton()
        for p in self.ids:
            self.matcher.add_word(p, len(p))
        self.matcher.make_automaton()
        self.edges = BoundedCache(self._merge_edges, 1 << 20)
        self.fits = BoundedCache(lambda pair: self._stay_apart(*pair), 400_000)
        self.shorter = BoundedCache(self._next_shorter, 1 << 20)
        self.packed_piece = BoundedCache(self._pack_piece, 1 << 20)
        self.parts = BoundedCache(self._pack_part, cached_parts)
        self.words = BoundedCache(self._pack_word, cached_parts)

    def merge(self, text: str) -> tuple[list[str], list, list]:
        """Plain merging of a short text: its pieces, and what stood at its left and right edge until which merge."""
        parts, left, right = list(text), [], []
        while True:
            best, at = NEVER, -1
            for i in range(len(parts) - 1):
                r = self.rank.get(parts[i] + parts[i + 1], NEVER)
                if r < best:
                    best, at = r, i
            if at < 0:
                return parts, [*left, (parts[0], NEVER)], [*right, (parts[-1], NEVER)]
            if at == 0:
                left.append((parts[0], best))
            if at == len(parts) - 2:
                right.append((parts[-1], best))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _merge_edges(self, piece: str):
        """The edge histories of a piece, or None when merging its own text never makes it."""
        parts, left, right = self.merge(piece)
        return (left, right) if len(parts) == 1 else None

    def _stay_apart(self, a: str, b: str) -> bool:
        """Merge ``a`` and ``b`` side by side in merge order: does nothing ever join across their border?"""
        ends, starts = self.edges[a][1], self.edges[b][0]
        i = j = 0
        while True:
            (end, end_until), (start, start_until) = ends[i], starts[j]
            across = self.rank.get(end + start, NEVER)
            # Among equal merges the leftmost goes first: one inside a, then the border, then one inside b.
            if across < end_until and across <= start_until and across < NEVER:
                return False
            if end_until == NEVER and start_until == NEVER:
                return True
            if end_until <= start_until:
                i += 1
            else:
                j += 1

    def pieces(self, text: str) -> list[str]:
        """The pieces of one text; characters outside the vocabulary stand alone."""
        n = len(text)
        longest = [1] * n
        for end, size in self.matcher.iter(text):  # for one start, longer matches come later
            longest[end - size + 1] = size
        dead = bytearray(n + 1)
        fits, edges, shorter = self.fits, self.edges, self.shorter
        out: list[str] = []
        at, before = 0, ""
        piece = text[: longest[0]] if n else ""
        while at < n:
            while piece and (dead[at + len(piece)] or not edges[piece] or (before and not fits[before, piece])):
                piece = shorter[piece]
            if piece:
                out.append(piece)
                at += len(piece)
                before = piece
                piece = text[at : at + longest[at]] if at < n else ""
            else:
                dead[at] = 1
                piece = out.pop()  # its end is dead now, so a shorter one follows
                at -= len(piece)
                before = out[-1] if out else ""
        return out

    def _next_shorter(self, piece: str) -> str:
        """The longest proper prefix that is a piece or a single character; empty after that."""
        return next((piece[:k] for k in range(len(piece) - 1, 0, -1) if k == 1 or piece[:k] in self.ids), "")

    def _pack_piece(self, piece: str) -> bytes:
        known = self.ids.get(piece)
        return np.array([self.byte_ids[b] for b in piece.encode()] if known is None else [known], "<i4").tobytes()

    def _pack_part(self, part: str) -> bytes:
        return b"".join(map(self.packed_piece.__getitem__, self.pieces(part)))

    def _pack_word(self, word: str) -> bytes:
        parts = PARTS.findall(SPACE + word)
        return self.parts[parts[0]] if len(parts) == 1 else b"".join(map(self.parts.__getitem__, parts))

    def encode_packed(self, text: str | None) -> bytes:
        """Ids of a whole text as packed 32-bit integers; nothing for a null or empty text."""
        text = self.library.normalize(text) if text else ""
        if SPACE * 2 in text:  # several spaces belong together
            return b"".join(map(self.parts.__getitem__, PARTS.findall(text)))
        return b"".join(map(self.words.__getitem__, text[1:].split(SPACE))) if text else b""

    def encode(self, text: str | None) -> list[int]:
        return np.frombuffer(self.encode_packed(text), "<i4").tolist()

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@lru_cache(maxsize=2)
def load_encoder(model_file: str) -> PieceEncoder:
    """One encoder per Python worker."""
    return PieceEncoder(model_file)


def round_trip(text: Column, model_file: str | None = None) -> Column:
    """Encode a text column and decode it again: ``struct<ids array<int>, decoded string>``.

    Null and empty texts give no ids and an empty string. The model file is read on the executors; by
    default it is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder(model_file or tokenizer_file("piece_bpe_32k.model"))
        for batch in batches:
            for low in range(0, len(batch), 500):  # ids take more room than their text, so few texts' are held
                packed = [encoder.encode_packed(t) for t in batch.slice(low, 500).to_pylist()]
                decoded = [encoder.decode(np.frombuffer(p, "<i4").tolist()) if p else "" for p in packed]
                yield pa.StructArray.from_arrays([int_lists(packed), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return F.arrow_udf(encode, "struct<ids: array<int>, decoded: string>")(text)
