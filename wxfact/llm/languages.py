"""Label the languages of a text, span by span.

A word's script leaves only the languages that are written in it. Each word then
gets a score per remaining language from its character n-grams, and a Viterbi
pass with a penalty for changing language labels the words, so that a few
misleading words don't break a span while a passage in another language shows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxfact.llm.text import utf8

# First code point of each block of one script; common letters of several scripts fall to the nearest below.
SCRIPTS = {
    "latin": [0x0041, 0x1E00],
    "greek": [0x0370, 0x1F00],
    "cyrillic": [0x0400],
    "armenian": [0x0530],
    "hebrew": [0x0590],
    "arabic": [0x0600],
    "indic": [0x0900],
    "thai": [0x0E00],
    "tibetan": [0x0F00],
    "georgian": [0x10A0],
    "ethiopic": [0x1200],
    "khmer": [0x1780],
    "other": [0x0000, 0x07C0, 0x1000, 0x1380, 0x1800, 0x2000, 0xA000, 0xD7B0, 0xFE00],
    "kana": [0x3040],
    "han": [0x2E80, 0x3400, 0xF900, 0x20000],
    "hangul": [0x1100, 0x3130, 0xAC00],
}
BLOCKS = sorted((start, i) for i, starts in enumerate(SCRIPTS.values()) for start in starts)
BLOCK_START = np.array([b[0] for b in BLOCKS])
BLOCK_SCRIPT = np.array([b[1] for b in BLOCKS])

BUCKETS = 1 << 16
ORDERS = (1, 2, 3, 4)
UNDETERMINED = "und"
# Words whose scores a worker remembers.
REMEMBERED = 200_000
# ASCII characters that are no letters separate words.
SEPARATED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """languages; log10 probability per n-gram bucket and language; share of each script in each language."""

    languages: list[str]
    grams: np.ndarray
    scripts: np.ndarray


def _words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A text's bytes with single spaces around words, and where its words start and end."""
    clean = b" " + b" ".join(text.translate(SEPARATED).split()) + b" "
    data = np.frombuffer(clean, np.uint8)
    gaps = np.flatnonzero(data == 32)
    return data, gaps[:-1] + 1, gaps[1:]


def _grams(data: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, the bucket of the n-gram at each byte; -1 where it would run over a word's end."""
    space = data == 32
    value = np.zeros(len(data), np.uint32)
    broken = np.zeros(len(data), bool)
    for n in range(1, max(ORDERS) + 1):
        size = len(data) - n + 1
        if size <= 0:
            return
        value = value[:size] * np.uint32(0x01000193) ^ data[n - 1 :]
        if n > 2:
            broken = broken[:size] | space[n - 2 : -1][:size]  # a space inside, not at an end
        if n in ORDERS:
            yield np.where(broken[:size], -1, ((value * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int32))


def _word_scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Script number of each word's first letter, from its UTF-8 bytes."""
    b = [data[np.minimum(starts + i, len(data) - 1)].astype(np.int64) for i in range(4)]
    point = np.select(
        [b[0] < 0x80, b[0] < 0xE0, b[0] < 0xF0],
        [b[0], (b[0] & 31) << 6 | b[1] & 63, (b[0] & 15) << 12 | (b[1] & 63) << 6 | b[2] & 63],
        (b[0] & 7) << 18 | (b[1] & 63) << 12 | (b[2] & 63) << 6 | b[3] & 63,
    )
    return BLOCK_SCRIPT[np.searchsorted(BLOCK_START, point, "right") - 1]


def _pieces(texts: Iterable[bytes], limit: int = 1 << 20) -> Iterator[list[bytes]]:
    """Texts in runs of about ``limit`` bytes, to bound memory."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= limit:
            yield run
            run, size = [], 0
    if run:
        yield run


def train(docs: DataFrame, text: Column, lang: Column, per_language: int = 1000) -> LanguageModel:
    """Learn from labelled documents, about ``per_language`` of each language, drawn by a hash of doc_id.

    Only sums per language leave the executors. Rows without text or language
    teach nothing; without any labelled row there are no languages.
    """
    spark = docs.sparkSession
    labelled = docs.select("doc_id", text.alias("text"), lang.alias("lang")).where("lang is not null and text is not null")
    counts = labelled.groupBy("lang").count().withColumn("share", F.lit(float(per_language)) / F.col("count")).drop("count")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1 << 30)) / (1 << 30)
    drawn = labelled.join(F.broadcast(counts), "lang").where(draw < F.col("share"))
    names = sorted(r.lang for r in counts.select("lang").collect())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                mine = sums.setdefault(name, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                for part in (value[i : i + (1 << 20)] for i in range(0, len(value), 1 << 20)):
                    data, starts, _ = _words(part)
                    for grams in _grams(data):
                        mine[:BUCKETS] += np.bincount(grams[grams >= 0], minlength=BUCKETS)
                    if len(starts):
                        mine[BUCKETS:] += np.bincount(_word_scripts(data, starts), minlength=len(SCRIPTS))
        for name, mine in sums.items():
            at = np.flatnonzero(mine)
            yield pa.record_batch([pa.array([name] * len(at)), pa.array(at), pa.array(mine[at])], names=["lang", "gram", "n"])

    partial = drawn.select("lang", F.lower("text").cast("binary")).mapInArrow(count, "lang string, gram long, n long")
    table = np.zeros((BUCKETS + len(SCRIPTS), len(names)))
    # At most BUCKETS rows for each language.
    for r in partial.groupBy("lang", "gram").agg(F.sum("n").alias("n")).collect():
        table[r.gram, names.index(r.lang)] = r.n
    grams, scripts = table[:BUCKETS] + 0.1, table[BUCKETS:]
    return LanguageModel(
        names,
        np.log10(grams / grams.sum(axis=0, keepdims=True)).astype(np.float32),
        scripts / np.maximum(scripts.sum(axis=0, keepdims=True), 1),
    )


class WordScores(dict):
    """Numbers of words seen so far, and each one's log10 share of every language."""

    def __init__(self, model: LanguageModel) -> None:
        super().__init__()
        self.model = model
        self.table = np.vstack([model.grams, np.zeros((1, len(model.languages)), np.float32)])
        self.scores = np.zeros((0, len(model.languages)), np.float32)
        self.sizes = np.zeros(0, np.int64)
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number

    def look_up(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all words of ``texts``: scores, lengths in bytes, and the number of words of each text."""
        if len(self) > REMEMBERED:
            self.clear()
            self.__init__(self.model)
        numbers, counts = [], []
        for text in texts:
            words = text.translate(SEPARATED).split()
            numbers.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
            counts.append(len(words))
        scored = [self._score(self.new[i : i + 50_000]) for i in range(0, len(self.new), 50_000)]
        self.scores = np.concatenate([self.scores, *scored])
        self.sizes = np.append(self.sizes, np.fromiter(map(len, self.new), np.int64, len(self.new)))
        self.new = []
        at = np.concatenate([np.empty(0, np.int64), *numbers])
        return self.scores[at], self.sizes[at], np.array(counts, np.int64)

    def _score(self, words: list[bytes]) -> np.ndarray:
        data, starts, _ = _words(b" ".join(words))
        scores = np.zeros((len(starts), self.table.shape[1]), np.float32)
        for grams in _grams(data):
            # A gram counts for the word it starts in or just before; bucket -1 is the row of zeros.
            grams = np.append(grams, np.full(len(data) - len(grams), -1, np.int32))
            grams[-1] = -1  # the last space stands before no word
            scores += np.add.reduceat(self.table[grams], starts - 1, axis=0)
        # Grams of several orders repeat the same evidence.
        scores /= len(ORDERS)
        written = self.model.scripts[_word_scripts(data, starts)] > 0.01
        scores[~written & written.any(axis=1, keepdims=True)] = -1e6
        top = scores.max(axis=1, keepdims=True)
        scores -= top + np.log10(np.power(10, scores - top).sum(axis=1, keepdims=True))
        return np.maximum(scores, -3)


def best_labels(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word that makes the best path through each text, all texts at once.

    ``scores`` holds the words of the texts one after another, ``counts`` how
    many each has. Ties go to the first language.
    """
    order = np.argsort(-counts, kind="stable")
    lengths, first = counts[order], (np.cumsum(counts) - counts)[order]
    active = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), "right")
    changed = np.zeros(scores.shape, bool)
    came = np.zeros(len(scores), np.int16)
    total = np.zeros((len(counts), scores.shape[1]), np.float32)
    for t, n in enumerate(active.tolist()):
        at, now = first[:n] + t, total[:n]
        if t:
            best = now.argmax(axis=1)
            came[at] = best
            switch = now[np.arange(n), best][:, None] - penalty
            changed[at] = switch > now
            np.maximum(now, switch, out=now)
        now += scores[at]
    label = total.argmax(axis=1) if scores.shape[1] else np.zeros(len(counts), int)
    labels = np.zeros(len(scores), np.int16)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        labels[at] = label[:n]
        label[:n] = np.where(changed[at, label[:n]], came[at], label[:n])
    return labels


def identify(text: Column, model: LanguageModel, penalty: float = 4.0) -> Column:
    """Struct of lang_pred, score and spans for a text.

    spans lists lang and n_words of each run of words in one language. lang_pred
    is the language of most letters, score its share of them. Null texts, and
    those without a letter, get ``und``, score 0 and no spans.
    """
    kind = "struct<lang_pred:string,score:double,spans:array<struct<lang:string,n_words:int>>>"
    names = np.array([*model.languages, UNDETERMINED], object)
    memory: list[WordScores] = []  # one for all batches of a task

    @F.arrow_udf(kind)
    def label(texts: pa.Array) -> pa.Array:
        predicted, share, spans, ends = [], [], [], [0]
        words = memory[0] if memory else WordScores(model)
        memory[:] = [words]
        for run in _pieces((t.as_buffer().to_pybytes() for t in texts), 1 << 23):
            parts = [words.look_up(part) for part in _pieces(run)]
            scores, sizes, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
            labels = best_labels(scores, counts, penalty)
            doc = np.repeat(np.arange(len(counts)), counts)
            letters = np.zeros((len(counts), len(names)))
            np.add.at(letters, (doc, labels), sizes)
            whole = letters.sum(axis=1)
            best = np.where(whole > 0, letters.argmax(axis=1), len(names) - 1)
            predicted += names[best].tolist()
            share += (letters[np.arange(len(counts)), best] / np.maximum(whole, 1)).tolist()
            new = np.ones(len(labels), bool)
            new[1:] = (labels[1:] != labels[:-1]) | (doc[1:] != doc[:-1])
            at = np.flatnonzero(new)
            spans.append((names[labels[at]], np.diff(np.append(at, len(labels)))))
            ends += (ends[-1] + np.cumsum(np.bincount(doc[at], minlength=len(counts)))).tolist()
        langs, sizes = (np.concatenate(x) if spans else [] for x in (zip(*spans, strict=True) if spans else ((), ())))
        runs = pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(sizes, pa.int32())], ["lang", "n_words"])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs)
        return pa.StructArray.from_arrays(
            [pa.array(predicted, pa.string()), pa.array(share, pa.float64()), lists], ["lang_pred", "score", "spans"]
        )

    lettered = F.when(text.rlike(r"\p{L}"), F.lower(text)) if model.languages else F.lit(None).cast("string")
    return label.asNondeterministic()(utf8(lettered))
