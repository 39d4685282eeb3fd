"""How the tokens of two vocabularies line up over a corpus.

Both tokenizers cut the same bytes. Where tokens of both end at the same byte, the
two tokens are linked, and the tokens since the last such byte form a group. Most
groups are one token on each side with the same bytes. For those, a table from each
id of the first vocabulary to the id with the same bytes in the second says it all:
their links are counted in one vector of the first vocabulary's length. Only the
other links are shuffled as pairs of ids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxfact.llm.ranks import shipped_encoder
from wxfact.llm.storage import stored
from wxfact.llm.text import utf8

# Pairs of ids that go to every task, at most: those with more than this part of all pairs' links.
FREQUENT = 200_000
# Texts that are aligned together.
TOGETHER = 64

ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, groups string, groups_sha256 string, "
    "same array<struct<a:int,n:int>>, other array<struct<a:int,b:int,n:int>>"
)


class Aligned(NamedTuple):
    """Groups and links of some texts, one text after another."""

    groups: list[bytes]
    n_groups: np.ndarray
    doc: np.ndarray
    a: np.ndarray
    b: np.ndarray


class TokenAligner:
    """Two vocabularies and the table from ids of the first to the ids with the same bytes in the second."""

    def __init__(self, ranks: str, pieces: str) -> None:
        self.first = shipped_encoder(ranks)
        self.second = sentencepiece.SentencePieceProcessor(model_file=SparkFiles.get(pieces))
        self.raw = [self._piece_bytes(i) for i in range(self.second.get_piece_size())]
        # Pieces come after the single bytes that only fill gaps, and win.
        by_bytes = {raw: i for i, raw in enumerate(self.raw) if raw}
        self.same = np.array([by_bytes.get(raw, -1) for raw in self.first.raw])
        self.lengths = [np.array(list(map(len, raw))) for raw in (self.first.raw, self.raw)]
        # What each id looks like in a list of groups, by what follows it: more of the same side, or not.
        self.texts = [b"%d%s" % (i, end) for n, ends in ((len(self.first.raw), b",|"), (len(self.raw), b",;")) for i in range(n) for end in (ends[:1], ends[1:])]

    def _piece_bytes(self, i: int) -> bytes:
        model, text = self.second, self.second.id_to_piece(i)
        if model.is_byte(i):
            return bytes([int(text[3:5], 16)])
        return b"" if model.is_control(i) or model.is_unknown(i) else text.replace("▁", " ").encode()

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text with a space before it; none where either side's bytes are not the text's."""
        first, second = [], []
        for text, b in zip(texts, self.second.encode(texts, num_threads=1), strict=True):
            whole = b" " + text.encode()
            a = self.first.encode(" " + text) if text else np.empty(0, np.uint32)
            fits = bool(text) and b"".join(map(self.raw.__getitem__, b)) == whole
            first.append(a.astype(np.int64) if fits else np.empty(0, np.int64))
            second.append(np.array(b, np.int64) if fits else np.empty(0, np.int64))
        return first, second

    def align(self, first: list[np.ndarray], second: list[np.ndarray]) -> Aligned:
        a, b = np.concatenate(first), np.concatenate(second)
        # Places in all texts one after another; each text ends in both lists.
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        _, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        closes_a, closes_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        closes_a[last_a] = closes_b[last_b] = True
        # Tokens in the order of a list of groups: those of the first side stand behind all earlier groups of the second.
        group_a, group_b = (np.cumsum(c) - c for c in (closes_a, closes_b))
        earlier_b, up_to_a = np.append(0, last_b + 1), np.append(last_a + 1, len(a))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + earlier_b[group_a]] = 2 * a + closes_a
        order[np.arange(len(b)) + up_to_a[group_b]] = 2 * (len(self.lengths[0]) + b) + closes_b
        written = list(map(self.texts.__getitem__, order.tolist()))
        sizes = [len(x) + len(y) for x, y in zip(first, second, strict=True)]
        cuts = np.cumsum([0, *sizes]).tolist()
        groups = [b"".join(written[i:j])[:-1] for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
        doc = np.repeat(np.arange(len(first)), list(map(len, first)))[last_a]
        return Aligned(groups, np.bincount(doc, minlength=len(first)), doc, a[last_a], b[last_b])


@lru_cache(maxsize=1)
def _aligner(ranks: str, pieces: str) -> TokenAligner:
    return TokenAligner(ranks, pieces)


def _counted(doc: np.ndarray, n_docs: int, names: str, *ids: np.ndarray) -> pa.ListArray:
    """For each document its distinct ids (or tuples of ids) with their numbers."""
    key = doc.astype(np.int64)
    for some in ids:
        key = (key << 20) + some
    key, n = np.unique(key, return_counts=True)
    columns = [pa.array(((key >> 20 * i) & 0xFFFFF).astype(np.int32)) for i in reversed(range(len(ids)))]
    ends = np.searchsorted(key >> 20 * len(ids), np.arange(n_docs + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([*columns, pa.array(n.astype(np.int32))], list(names)))


def align_tokens(docs: DataFrame, text: Column, ranks_path: str, pieces_path: str, with_groups: bool = True) -> DataFrame:
    """Both tokenizers' tokens of each text, lined up.

    ``ranks_path`` is a byte-level vocabulary, ``pieces_path`` a SentencePiece one
    that puts a space before a text; the other side gets the same space. Null and
    empty texts, and those that a vocabulary can't write back byte by byte, have no
    tokens. groups lists ids as ``a1,a2|b1;a3|b2,b3`` (null unless ``with_groups``)
    and groups_sha256 is its digest, '' without tokens. same counts the links that
    the table of equal bytes knows, other the rest.
    """
    spark = docs.sparkSession
    for path in (ranks_path, pieces_path):
        spark.sparkContext.addFile(path)
    names = [path.rpartition("/")[2] for path in (ranks_path, pieces_path)]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*names)
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                rows = batch.slice(at, TOGETHER)
                first, second = aligner.tokens([t.as_buffer().to_pybytes().decode() for t in rows["text"]])
                found = aligner.align(first, second)
                known = aligner.same[found.a] == found.b
                digests = [hashlib.sha256(g).hexdigest() if g else "" for g in found.groups]
                columns = [rows["doc_id"], *(pa.array(list(map(len, x)), pa.int64()) for x in (first, second)), pa.array(found.n_groups, pa.int64())]
                columns.append(pa.array([g.decode() for g in found.groups]) if with_groups else pa.nulls(len(rows), pa.string()))
                columns += [pa.array(digests, pa.string()), _counted(found.doc[known], len(rows), "an", found.a[known])]
                columns.append(_counted(found.doc[~known], len(rows), "abn", found.a[~known], found.b[~known]))
                yield pa.record_batch(columns, names=["doc_id", "n_a", "n_b", "n_groups", "groups", "groups_sha256", "same", "other"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8(text).alias("text")).mapInArrow(align, ALIGNED)


def same_bytes(ranks_path: str, pieces_path: str) -> np.ndarray:
    """For each id of the first vocabulary, the id with the same bytes in the second; -1 if there is none."""
    return _aligner(*(path.rpartition("/")[2] for path in (ranks_path, pieces_path))).same


def _vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0)
    for batch in batches:
        links = batch["same"].flatten()
        add = np.bincount(links.field("a"), links.field("n"), len(counts))
        add[: len(counts)] += counts
        counts = add
    ids = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(counts[ids].astype(np.int64))], names=["a", "n"])


def link_counts(aligned: DataFrame, same: np.ndarray) -> tuple[np.ndarray, DataFrame]:
    """Links of each id with its equal over the corpus, and the other linked pairs (a, b, links)."""
    counts = np.zeros(len(same), np.int64)
    for row in aligned.select("same").mapInArrow(_vector, "a long, n long").groupBy("a").agg(F.sum("n").alias("n")).collect():
        counts[row.a] = row.n
    pairs = aligned.select(F.explode("other").alias("p")).groupBy("p.a", "p.b").agg(F.sum("p.n").alias("links"))
    return counts, stored(pairs, "pairs")


def rate_links(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """Add n_links, n_best and count_sum to stored rows of ``align_tokens``.

    A pair's count is its number of links in all documents. n_best are the links
    whose pair is the most frequent one of its second id (or equal to that);
    count_sum adds up the counts of a document's links.
    """
    counts, pairs = link_counts(aligned, same)
    best = np.zeros(max(same, default=0) + 1, np.int64)
    np.maximum.at(best, same[same >= 0], counts[same >= 0])
    total = 0
    for row in pairs.groupBy("b").agg(F.max("links").alias("most"), F.sum("links").alias("links")).collect():  # a row for each id
        best = np.pad(best, (0, max(0, row.b + 1 - len(best))))
        best[row.b] = max(best[row.b], row.most)
        total += row.links
    often = pairs.where(F.col("links") > total / FREQUENT).toArrow().sort_by([("a", "ascending"), ("b", "ascending")])
    keys = np.append((often["a"].to_numpy().astype(np.int64) << 20) + often["b"].to_numpy(), 1 << 62)
    values = np.append(often["links"].to_numpy(), 0)
    shared = aligned.sparkSession.sparkContext.broadcast((same, counts, best, keys, values))

    @F.arrow_udf("struct<best:long,sum:long,rare:array<struct<a:int,b:int,n:int,most:long>>>")
    def rate(known: pa.Array, other: pa.Array) -> pa.Array:
        same, counts, best, keys, values = shared.value
        n_best, sums = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)

        def add(doc: np.ndarray, n: np.ndarray, links: np.ndarray, most: np.ndarray) -> None:
            np.add.at(n_best, doc, n * (links == most))
            np.add.at(sums, doc, n * links)

        links, doc = known.flatten(), np.repeat(np.arange(len(known)), np.diff(known.offsets))
        a = links.field("a").to_numpy()
        add(doc, links.field("n").to_numpy(), counts[a], best[same[a]])
        links, doc = other.flatten(), np.repeat(np.arange(len(other)), np.diff(other.offsets))
        a, b, n = (links.field(x).to_numpy() for x in "abn")
        key = (a.astype(np.int64) << 20) + b
        at = np.searchsorted(keys, key)
        here = keys[at] == key
        add(doc[here], n[here], values[at[here]], best[b[here]])
        ends = np.searchsorted(doc[~here], np.arange(len(other) + 1))
        rare = pa.StructArray.from_arrays([pa.array(x[~here]) for x in (a, b, n, best[b])], ["a", "b", "n", "most"])
        rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare)
        return pa.StructArray.from_arrays([pa.array(n_best), pa.array(sums), rare], ["best", "sum", "rare"])

    columns = [c for c in aligned.columns if c not in ("same", "other")]
    rated = aligned.select(*columns, rate.asNondeterministic()("same", "other").alias("r"), F.monotonically_increasing_id().alias("_row"))
    rated = stored(rated, "rated")
    # Pairs that no task knows by heart are each in few documents.
    rare = rated.select("_row", F.explode("r.rare").alias("p")).select("_row", "p.*")
    found = rare.join(pairs.where(F.col("links") <= total / FREQUENT), ["a", "b"])
    found = found.groupBy("_row").agg(
        F.sum(F.when(F.col("links") == F.col("most"), F.col("n")).otherwise(0)).alias("_best"), F.sum(F.col("n") * F.col("links")).alias("_sum")
    )
    return rated.join(found, "_row", "left").select(
        *columns,
        F.col("n_groups").alias("n_links"),
        (F.col("r.best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("r.sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"),
    )
