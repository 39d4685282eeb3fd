"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Vectors are searched in blocks. A block keeps its vectors in buckets of similar
length, and for each coordinate of a bucket a list of the unit vectors by value.
To reach a wanted score, a unit vector may turn away from the anchor by a certain
angle at most; that leaves a range of values in each coordinate. The anchor's
largest coordinates have the narrowest ranges; only rows within all of them are
scored. Buckets too short to reach the score are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxfact.llm.storage import stored

# Vectors of a block and of a bucket in it, and coordinates that an anchor looks at.
VECTORS, BUCKET, FOCUS = 16384, 1024, 3
# Anchors that are searched together.
TOGETHER = 256
ROUNDING = 1e-9


def _matrix(lists: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros, longer ones are cut to ``width``."""
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False)
    width = max(sizes, default=0) if width is None else width
    if (sizes == width).all():
        return values.reshape(len(lists), width)
    row = np.repeat(np.arange(len(lists)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(lists), width))
    out[row[place < width], place[place < width]] = values[place < width]
    return out


class Bucket:
    """Vectors of similar length, and for each coordinate their numbers by its value in the unit vectors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.longest = lengths.max()
        units = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(units, axis=0).astype(np.int32)
        self.values = np.take_along_axis(units, self.order, axis=0)

    def candidates(self, unit: np.ndarray, length: float, least: float) -> np.ndarray | None:
        """Numbers of the rows that may score ``least`` with an anchor; None for all rows."""
        if least <= 0 or not len(unit):
            return None
        cosine = least / max(length * self.longest, 1e-300)
        if cosine > 1 + ROUNDING:
            return np.empty(0, np.int64)
        turn = math.acos(min(cosine, 1.0))
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        own = np.arccos(np.clip(unit[focus], -1, 1))
        low = np.cos(np.minimum(own + turn, np.pi)) - ROUNDING
        high = np.cos(np.maximum(own - turn, 0)) + ROUNDING
        ranges = [
            self.order[np.searchsorted(self.values[:, f], a) : np.searchsorted(self.values[:, f], b, "right"), f]
            for f, a, b in zip(focus, low, high, strict=True)
        ]
        if min(map(len, ranges)) > len(self.ids) // 2:
            return None  # scoring all at once is cheaper than narrowing down
        met = np.zeros(len(self.ids), np.int8)
        for rows in ranges:
            met[rows] += 1
        return np.flatnonzero(met == len(ranges))


class Block:
    """Buckets of one block's vectors, longest first. Of rows with equal ids only the first counts."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        _, first = np.unique(ids, return_index=True)
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        order = first[np.argsort(-lengths[first], kind="stable")]
        parts = [order[i : i + BUCKET] for i in range(0, len(order), BUCKET)]
        self.width = vectors.shape[1]
        self.buckets = [Bucket(ids[p], labels[p], vectors[p], lengths[p]) for p in parts]

    def search(
        self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every band of scores of every anchor, its ``k`` best rows of the same or of another label.

        ``low`` and ``high`` are (anchors, bands). Returns the flat number of the
        band, the row's id and its score; equal scores go to the smaller id.
        """
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        units = vectors / np.maximum(lengths, 1e-300)[:, None]
        bands = low.shape[1]
        least = low.copy()  # rises to each band's k-th best score so far
        found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        for bucket in self.buckets:
            reach = least.min(axis=1, initial=np.inf)
            some = [bucket.candidates(*x) for x in zip(units, lengths, reach, strict=True)]
            whole = np.array([i for i, rows in enumerate(some) if rows is None], np.int64)
            scores = vectors[whole] @ bucket.vectors.T
            at, row = np.nonzero(scores >= reach[whole][:, None])
            parts = [(whole[at], row, scores[at, row])]
            for i, rows in enumerate(some):
                if rows is not None and len(rows):
                    parts.append((np.full(len(rows), i), rows, bucket.vectors[rows] @ vectors[i]))
            anchor, row, score = (np.concatenate(x) for x in zip(*parts, strict=True))
            fits = ((bucket.labels[row] == labels[anchor]) == same) & (bucket.ids[row] != ids[anchor])
            anchor, row, score = anchor[fits], row[fits], score[fits]
            hit, band = np.nonzero((score[:, None] >= least[anchor]) & (score[:, None] <= high[anchor]))
            flat = np.concatenate([found[0], anchor[hit] * bands + band])
            near = np.concatenate([found[1], bucket.ids[row[hit]]])
            score = np.concatenate([found[2], score[hit]])
            order = np.lexsort((near, -score, flat))
            flat = flat[order]
            rank = np.arange(len(flat)) - np.searchsorted(flat, flat)
            keep = order[rank < k]
            found = (flat[rank < k], near[keep], score[keep])
            last = flat[rank == k - 1]
            least.reshape(-1)[last] = score[order[rank == k - 1]]
        return found


def _search_blocks(same: bool, k: int, lowest: int, highest: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's vectors come first, then its anchors, which pass by in batches."""
        number, gathered, block = None, [], None
        for batch in batches:
            cuts = np.flatnonzero(np.diff(batch["block"].to_numpy())) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                rows = batch.slice(a, b - a)
                if rows["block"][0].as_py() != number:
                    number, gathered, block = rows["block"][0].as_py(), [], None
                asked = np.searchsorted(rows["is_anchor"].to_numpy(zero_copy_only=False), True)
                if asked:
                    gathered.append(rows.slice(0, asked))
                for at in range(asked, len(rows), TOGETHER):
                    if block is None:
                        table = pa.Table.from_batches(gathered, rows.schema).combine_chunks()
                        vectors = _matrix(table["vector"].chunk(0)) if len(table) else np.zeros((0, 0))
                        block, gathered = Block(table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors), []
                    yield _ask(block, rows.slice(at, TOGETHER))

    def _ask(block: Block, anchors: pa.RecordBatch) -> pa.RecordBatch:
        targets = anchors["scores"]
        if same:
            low, high = np.full((len(anchors), 1), -np.inf), np.full((len(anchors), 1), np.inf)
        else:
            positive = _matrix(targets)
            low, high = np.ceil(positive * lowest / 100), np.floor(positive * highest / 100)
            sizes = np.diff(targets.offsets.to_numpy())
            low[np.arange(low.shape[1]) >= sizes[:, None]] = np.inf  # no such positive
        ids = anchors["vec_id"].to_numpy()
        vectors = _matrix(anchors["vector"], block.width)
        flat, near, score = block.search(ids, anchors["label"].to_numpy(), vectors, low, high, same, k)
        bands = max(1, low.shape[1])
        columns = [pa.array(ids[flat // bands]), pa.array(flat % bands), pa.array(near), pa.array(score.astype(np.int64))]
        return pa.record_batch(columns, names=["anchor_id", "band", "vec_id", "score"])

    return search


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95
) -> DataFrame:
    """Each anchor's nearest rows of its own label, and for each of them the hardest negatives.

    ``vectors`` has vec_id, label and vector (integers, array<double>), none null;
    scores are inner products, exact below 2^46. A negative has another label and
    scores ``lowest`` to ``highest`` percent of the positive's score. Higher
    scores come first, then smaller ids; fewer rows come back where fewer fit. Of
    rows that share a vec_id, only the one with the smallest label and vector counts.
    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "vector", is_anchor.alias("is_anchor"))
    blocks = -(-rows.count() // VECTORS) or 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    nothing = F.lit(None).cast("array<double>")
    listed = rows.select(block.alias("block"), F.lit(False).alias("is_anchor"), "vec_id", "label", "vector", nothing.alias("scores"))
    anchors = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r")).select("vec_id", "r.*")

    def best(asking: DataFrame, same: bool, k: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        asked = asking.select(every.alias("block"), F.lit(True).alias("is_anchor"), "vec_id", "label", "vector", "scores")
        dealt = listed.unionByName(asked).repartitionById(blocks, F.col("block"))
        dealt = dealt.sortWithinPartitions("block", "is_anchor", "vec_id", "label", "vector")
        found = dealt.mapInArrow(_search_blocks(same, k, lowest, highest), "anchor_id long, band long, vec_id long, score long")
        rank = F.row_number().over(Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    near = stored(best(anchors.withColumn("scores", nothing), True, positives), "positives")
    by_rank = F.sort_array(F.collect_list(F.struct("rank", F.col("score").cast("double").alias("score")))).getField("score")
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(by_rank.alias("scores"))
    hard = best(anchors.join(scores, "vec_id"), False, negatives)
    positive = near.select("anchor_id", (F.col("rank") - 1).alias("band"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(positive, ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
