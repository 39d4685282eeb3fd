"""Mix overlapping sources to target weights.

A document may belong to several sources. Documents with the same set of
sources form a pattern; all that planning needs of the corpus is the number of
words of each pattern. A minimum-cost flow then routes words from patterns to
the sources' quotas. Every further copy of a document costs more than the one
before, so nothing is repeated while unused words could serve instead. Within a
pattern, a seeded order decides which documents get the extra copy.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxfact.llm.flow import FlowGraph
from wxfact.llm.storage import stored

# Bits of a ticket that one pass of the search for the cut reads.
STEP = 12


def fill_targets(sizes: dict, weights: dict, total: float, copies: int) -> dict:
    """Share ``total`` words among sources by weight.

    No source gets more than ``copies`` times its size; what is above goes to
    the others by weight, until none is above.
    """
    targets: dict = {}
    left, open_sources = total, {s for s in sizes if weights[s] > 0}
    while open_sources:
        whole = sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if left * weights[s] / whole >= copies * sizes[s]}
        if not above:
            return {s: 0.0 for s in sizes} | targets | {s: left * weights[s] / whole for s in open_sources}
        targets |= {s: float(copies * sizes[s]) for s in above}
        left -= sum(targets[s] for s in above)
        open_sources -= above
    return {s: 0.0 for s in sizes} | targets


def route_words(patterns: dict[tuple, int], targets: dict, copies: int) -> dict[tuple, dict]:
    """Words that each pattern gives to each of its sources, at the least cost of repetition."""
    graph = FlowGraph()
    for source, target in targets.items():
        graph.arc(("source", source), "sink", round(target))
    arcs = {}
    for pattern, size in patterns.items():
        for copy in range(copies):
            graph.arc("corpus", ("pattern", pattern), size, copy)
        arcs |= {(pattern, s): graph.arc(("pattern", pattern), ("source", s), copies * size) for s in pattern}
    graph.solve("corpus", "sink")
    return {p: {s: graph.flow(arcs[p, s]) for s in p} for p in patterns}


@dataclass(frozen=True)
class Mix:
    """A planned mix.

    sources: source, source_size (words), target.
    patterns: pattern, full (copies that all its documents get), cut and fillers
    (which documents get one more).
    """

    sources: DataFrame
    patterns: DataFrame


def pattern_of(sources: Column) -> Column:
    """A document's set of sources as text that can be grouped and joined, null sources included."""
    return F.to_json(F.array_distinct(F.sort_array(sources)))


def _ticket(doc_id: Column, seed: int) -> Column:
    """A document's seeded place in the order of selection, 0 to 2^(2 * STEP) - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 64 - 2 * STEP)


def plan_mix(
    sized: DataFrame, weights: Sequence[float], share: float = 1.5, copies: int = 2, seed: int = 0
) -> Mix:
    """Plan a mix of ``sized`` (doc_id, pattern, size).

    ``weights`` go to the sources in code-point order, null last, and repeat.
    The mix holds ``share`` times all words, and no document more than
    ``copies`` times. Sources without words get a target of 0. An empty table
    gives an empty plan.
    """
    spark = sized.sparkSession
    # One row for each combination of sources, whatever the number of documents.
    rows = sized.groupBy("pattern").agg(F.sum("size").alias("size")).orderBy("pattern").collect()
    text = {tuple(json.loads(r.pattern)): r.pattern for r in rows}
    found = {tuple(json.loads(r.pattern)): r["size"] for r in rows}
    names = sorted({s for p in found for s in p}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(n for p, n in found.items() if s in p) for s in names}
    by_source = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets = fill_targets(sizes, by_source, share * sum(found.values()), copies)
    routed = route_words(found, targets, copies)

    need = {p: sum(routed[p].values()) for p in found}
    full = {p: min(copies, need[p] // found[p]) if found[p] else 0 for p in found}
    rest = [(text[p], need[p] - full[p] * found[p]) for p in found]
    cuts = _cuts(sized, spark.createDataFrame(rest, "pattern string, rest long"), seed)
    planned = [(text[p], full[p], *cuts.get(text[p], (0, []))) for p in found]
    return Mix(
        spark.createDataFrame([(s, sizes[s], targets[s]) for s in names], "source string, source_size long, target double"),
        spark.createDataFrame(planned, "pattern string, full int, cut long, fillers array<long>"),
    )


def _cuts(sized: DataFrame, rest: DataFrame, seed: int) -> dict[str, tuple[int, list[int]]]:
    """For each pattern, the ticket below which documents add up to ``rest``, and what fills the gap.

    Two passes over sums by ticket prefix find the cut, each with at most
    2^STEP rows for a pattern. The document at the cut may be long, so up to two
    others of the pattern whose sizes suit the gap best are added.
    """
    drawn = sized.withColumn("ticket", _ticket(F.col("doc_id"), seed))
    found = rest.withColumn("cut", F.lit(0).cast("long"))
    for level in (1, 0):
        prefix = F.shiftright("ticket", STEP * level)
        inside = drawn.join(F.broadcast(found), "pattern").where(F.shiftright(prefix, STEP) == F.col("cut"))
        sums = inside.groupBy("pattern", "rest", prefix.alias("prefix")).agg(F.sum("size").alias("size"))
        before = F.sum("size").over(Window.partitionBy("pattern").orderBy("prefix")) - F.col("size")
        cut = (
            sums.withColumn("before", before)
            .where(F.col("before") <= F.col("rest"))
            .groupBy("pattern", "rest")
            .agg(F.max(F.struct("prefix", "before")).alias("at"))
            .select("pattern", (F.col("rest") - F.col("at.before")).alias("rest"), F.col("at.prefix").alias("cut"))
        )
        found = sized.sparkSession.createDataFrame(cut.collect(), found.schema)
    gaps = {r.pattern: r.rest for r in found.collect()}
    result = {r.pattern: (r.cut, []) for r in found.collect()}
    for _ in range(2):
        rows = [(p, *result[p], gap) for p, gap in gaps.items() if gap > 0]
        open_gaps = sized.sparkSession.createDataFrame(rows, "pattern string, cut long, fillers array<long>, gap long")
        free = drawn.join(F.broadcast(open_gaps), "pattern").where(
            (F.col("ticket") >= F.col("cut")) & ~F.array_contains("fillers", F.col("doc_id")) & (F.col("size") > 0)
        )
        fit = F.min(F.struct(F.abs(F.col("gap") - F.col("size")).alias("off"), "ticket", "doc_id", "size"))
        for r in free.groupBy("pattern").agg(fit.alias("best")).collect():
            if r.best.off < gaps[r.pattern]:
                result[r.pattern][1].append(r.best.doc_id)
                gaps[r.pattern] -= r.best["size"]
            else:
                gaps[r.pattern] = 0
    return result


def with_copies(docs: DataFrame, mix: Mix, pattern: Column, seed: int = 0, into: str = "copies") -> DataFrame:
    """Add the column ``into``, how often the mix takes each document, without moving the documents.

    The plan has one row for each combination of sources and was made in the
    driver program, so it is small enough to broadcast.
    """
    extra = (_ticket(F.col("doc_id"), seed) < F.col("_mix.cut")) | F.array_contains("_mix.fillers", F.col("doc_id"))
    plan = mix.patterns.select(F.col("pattern").alias("_pattern"), F.struct("full", "cut", "fillers").alias("_mix"))
    return (
        docs.withColumn("_pattern", pattern)
        .join(F.broadcast(plan), "_pattern", "left")
        .withColumn(into, F.col("_mix.full") + extra.cast("int"))
        .drop("_pattern", "_mix")
    )


def mixed(docs: DataFrame, sources: Column, size: Column, weights: Sequence[float], share: float = 1.5, copies: int = 2, seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``.

    ``sources`` is an array of the sources a document belongs to, and ``size``
    its words. Documents without words never fill a quota and are left out.
    """
    sized = stored(docs.select("doc_id", pattern_of(sources).alias("pattern"), size.alias("size")), "mix-sizes")
    taken = with_copies(docs, plan_mix(sized, weights, share, copies, seed), pattern_of(sources), seed, "_copies")
    repeated = taken.where((F.col("_copies") > 0) & (size > 0)).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return repeated.select(*docs.columns)
