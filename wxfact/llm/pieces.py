"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton over all pieces reads a text once; at every position its output
links list the pieces that end there, and a Viterbi step keeps the best way to
reach the position. In a vocabulary with probabilities the best way has the
highest sum of scores. In one built by merging, it is the only way whose last
two pieces would stay apart when merged, which gives exactly the merged result.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wxfact.llm.text import Memory, utf8

SPACE = "▁"
# Encoded stretches of text and pairs of pieces that a worker remembers, about.
REMEMBERED = 150_000


def read_vocabulary(path: str) -> tuple[list[tuple[str, float]], dict[int, int], int]:
    """(text with spaces, score) by id, "" for ids that stand for no text; the ids of single bytes; the unknown id."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, byte_ids = [], {}
    for i in range(model.get_piece_size()):
        text = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(text[3:5], 16)] = i
        silent = model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        pieces.append(("" if silent else text.replace(SPACE, " "), model.get_score(i)))
    return pieces, byte_ids, model.unk_id()


class PieceModel:
    """Pieces of one vocabulary; ``merged`` says that it was built by merging, as BPE."""

    def __init__(self, pieces: list[tuple[str, float]], byte_ids: dict[int, int], unknown: int, merged: bool) -> None:
        """``pieces`` are (text with spaces, score) by id, "" for ids that stand for no text."""
        self.pieces, self.byte_ids, self.unknown, self.merged = pieces, byte_ids, unknown, merged
        self.ids = {p: i for i, (p, _) in enumerate(pieces) if p}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            # A piece that merging its own text doesn't give never ends up in a merged text.
            if not merged or len(piece) < 3 or len(self.merge(piece)) == 1:
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.alone = min((s for _, s in pieces), default=0.0) - 10  # score of a character of no piece
        self.apart = Memory(self._stay_apart, REMEMBERED)  # by left id * number of pieces + right id
        self.made = _Merges(self)
        # No piece has a space after another character, so what starts with spaces can be encoded on its own.
        # The same holds for line breaks if no piece has one.
        self.independent = not any(" " in p.lstrip(" ") for p in self.ids)
        breaks = "" if any("\n" in p for p in self.ids) else "\n"
        self.cut = re.compile(f" *[^ {breaks}]+| +" + (f"|{breaks}" if breaks else ""))
        self.memory = Memory(lambda text: np.array(self.viterbi(text), "<i4").tobytes(), REMEMBERED)

    @classmethod
    def load(cls, path: str, merged: bool) -> PieceModel:
        return cls(*read_vocabulary(path), merged)

    def merge(self, text: str, least: int = 1) -> list[str]:
        """Join neighbours whose union is a piece, highest score first, until none or ``least`` parts are left."""
        parts = list(text)
        while len(parts) > least:
            found = [(-self.pieces[i][1], k) for k in range(len(parts) - 1) if (i := self.ids.get(parts[k] + parts[k + 1])) is not None]
            if not found:
                break
            k = min(found)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _stay_apart(self, pair: int) -> bool:
        """Whether merging the text of two pieces gives the two pieces again.

        Their merges are undone from the last to the first. If the parts then at
        the border could have been joined earlier than what was undone last,
        merging would have crossed the border.
        """
        made = self.made
        a, b = (self.pieces[i][0] for i in divmod(pair, len(self.pieces)))
        known = self.merge(a + b) == [a, b] if "  " in a + b else None  # runs of spaces all have the same score
        limit, (rank_a, _, end_a), (rank_b, start_b, _) = float("inf"), made[a], made[b]
        while known is None:
            if (both := a + b) in self.ids and made[both][0] < limit:
                known = False
            elif rank_a < 0 and rank_b < 0:
                known = True
            elif rank_a > rank_b:
                limit, a = rank_a, end_a
                rank_a, _, end_a = made[a]
            else:
                limit, b = rank_b + 0.5, start_b  # of equal merges the left one comes first
                rank_b, start_b, _ = made[b]
        return known

    def viterbi(self, text: str) -> list[int]:
        """Ids of a stretch of text in one pass over it."""
        last = self._merged_way(text) if self.merged else self._likeliest_way(text)
        ids, at = [], len(text)
        while at:
            piece = last[at]
            if piece is None or piece < 0:
                at -= 1
                ids += [self.byte_ids.get(b, self.unknown) for b in reversed(text[at].encode())] if self.byte_ids else [self.unknown]
            else:
                ids.append(piece)
                at -= len(self.pieces[piece][0])
        return ids[::-1]

    def _merged_way(self, text: str) -> list[int | None]:
        """For each position the last piece of the merged text up to there; None after a character of no piece."""
        last: list[int | None] = [None] * (len(text) + 1)
        apart, many = self.apart, len(self.pieces)
        for end, (piece, length) in self.automaton.iter(text):
            end += 1
            if last[end] is None:  # else the piece is found: there is only one
                before = last[end - length]
                if before is not None and not apart[before * many + piece]:
                    continue
                last[end] = piece
        return last

    def _likeliest_way(self, text: str) -> list[int]:
        """For each position the last piece of the way there with the highest score; -1 for a character of no piece."""
        score, last = [0.0] + [float("-inf")] * len(text), [-1] * (len(text) + 1)
        done = 0
        for end, (piece, length) in self.automaton.iter(text):
            while done < end:  # what no piece reaches, its last character reaches alone
                done += 1
                score[done] = max(score[done], score[done - 1] + self.alone) if last[done] < 0 else score[done]
            if (total := score[end + 1 - length] + self.pieces[piece][1]) > score[end + 1]:
                score[end + 1], last[end + 1] = total, piece
        return last

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers; an empty text has none."""
        if not text:
            return b""
        text = " " + text.replace(SPACE, " ")
        if not self.independent:
            return np.array(self.viterbi(text), "<i4").tobytes()
        self.memory.trim()
        self.apart.trim()
        return b"".join(map(self.memory.__getitem__, self.cut.findall(text)))


class _Merges(dict):
    """For each piece when it is merged, and from which two parts; characters are there from the start."""

    def __init__(self, model: PieceModel) -> None:
        super().__init__()
        self.model = model

    def __missing__(self, piece: str) -> tuple[float, str, str]:
        parts = self.model.merge(piece, 2)
        rank = -self.model.pieces[self.model.ids[piece]][1] if len(piece) > 1 else -1.0
        self[piece] = made = (rank, parts[0], parts[-1])
        return made


@lru_cache(maxsize=2)
def _loaded(name: str, merged: bool) -> PieceModel:
    return PieceModel.load(SparkFiles.get(name), merged)


@lru_cache(maxsize=2)
def piece_bytes(path: str) -> list[bytes]:
    """What each id stands for; all that decoding needs."""
    pieces, byte_ids, _ = read_vocabulary(path)
    raw = [p.encode() for p, _ in pieces]
    for value, i in byte_ids.items():
        raw[i] = bytes([value])
    return raw


def join_pieces(ids: list[int], raw: list[bytes]) -> str:
    """The text that ids stand for, without the space that encoding puts before it."""
    return b"".join(map(raw.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def ship(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to every executor; returns the name it has there."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def encode(text: Column, model: str, merged: bool = True) -> Column:
    """Piece ids (array<int>) of a text; none for a null or empty one. ``model`` is what ``ship`` returned."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        pieces = _loaded(model, merged)
        found = [pieces.encode(t.as_buffer().to_pybytes().decode()) for t in texts]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return ids.asNondeterministic()(utf8(text))


def decode(ids: Column, model: str) -> Column:
    """The text that piece ids stand for; null for null."""

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        raw = piece_bytes(SparkFiles.get(model))
        return pa.array((None if not x.is_valid else join_pieces(x.values.to_numpy().tolist(), raw) for x in lists), pa.string())

    return texts(ids)
