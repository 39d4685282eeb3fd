"""Exact top-k search by inner product with the threshold algorithm.

For each dimension the vectors are listed by value. A query walks down all lists
at once, from the end that its own component favours, and scores what it meets.
No vector that it hasn't met can score above the sum of the values where it
stands, so it stops when that bound is below its k-th best score.

Vectors are searched in blocks with lists of their own, and each query's best of
all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one block of vectors, and of one block of queries.
VECTORS, QUERIES = 8192, 4096


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


class SortedLists:
    """Vectors, and for each dimension their numbers by ascending value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable").astype(np.int32)
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)

    def search(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the k best for ``query``, ties to the smaller id, without ``own_id``."""
        rows = len(self.ids)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        met = self.ids == own_id
        best, scores = np.empty(0, np.int64), np.empty(0)
        depth, before = max(k, rows // 32), 0
        while before < rows:
            depth = min(depth, rows)
            seen = met.copy()
            seen[self.order[rows - depth : rows - before, up]] = True
            seen[self.order[before:depth, down]] = True
            if not len(up) and not len(down):
                seen[:] = True  # every vector scores 0
            new = np.flatnonzero(seen & ~met)
            met = seen
            best = np.concatenate([best, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            keep = np.lexsort((best, -scores))[:k]
            best, scores = best[keep], scores[keep]
            if depth == rows or met.all():
                break
            bound = query[up] @ self.values[rows - depth - 1, up] + query[down] @ self.values[depth, down]
            if len(best) == k and bound < scores[-1]:
                break
            before, depth = depth, depth * 2
        return best, scores


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones end in zeros."""
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the ``k`` other rows with the highest inner product.

    ``vectors`` has vec_id and vector (integers, array<double>); scores are exact
    while they stay below 2^53. A query has fewer rows if there are fewer others.
    Equal scores go to the smaller vec_id. Repeated rows of one vec_id count as
    one query, and each as a candidate.
    """
    marked = vectors.select("vec_id", "vector", is_query.alias("is_query"))
    total, asked = marked.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, groups = (int(-(-n // size)) or 1 for n, size in ((total, VECTORS), (asked, QUERIES)))
    block = F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks))
    group = F.pmod(F.xxhash64("vec_id", F.lit("group")), F.lit(groups))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    candidates = marked.select("vec_id", "vector", block.alias("block"), every(groups).alias("group"))
    queries = marked.where("is_query").dropDuplicates(["vec_id"])
    queries = queries.select("vec_id", "vector", every(blocks).alias("block"), group.alias("group"))

    def search(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        width = max([0, *rows["vector"].map(len), *asking["vector"].map(len)])
        lists = SortedLists(rows["vec_id"].to_numpy(np.int64), _matrix(rows["vector"], width))
        found = [
            pd.DataFrame({"query_id": own, "vec_id": lists.ids[best], "score": scores.astype(np.int64)})
            for own, query in zip(asking["vec_id"], _matrix(asking["vector"], width), strict=True)
            for best, scores in [lists.search(query, own, k)]
        ]
        return pd.concat([pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype(np.int64), *found])

    cells = candidates.groupBy("block", "group").cogroup(queries.groupBy("block", "group"))
    found = cells.applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
