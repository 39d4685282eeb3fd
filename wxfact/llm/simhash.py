"""Near duplicates by SimHash, found with a generalised pigeonhole search.

Two fingerprints that differ in at most ``distance`` bits must agree, up to a
threshold of its own, in at least one part of any partition of their bits whose
thresholds, each plus one, add up to ``distance`` plus one. Bits that vary
together go into one part, and dynamic programming picks the thresholds with
the lowest estimated cost. Agreement up to t bits in a part means equality after
clearing some t of its bits, so every probe is an equality on a masked
fingerprint: a plain shuffle by key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxfact.llm.components import connected_components
from wxfact.llm.storage import stored
from wxfact.llm.text import utf8

# Distinct fingerprints that the search plan is estimated from.
SAMPLE = 8000
# Fingerprints with one key that a single cell compares; larger groups are dealt over several cells.
CELL = 20_000
# What one probe costs, in comparisons of two fingerprints.
PROBE_COST = 100


def _bits(text: bytes, shingle: int) -> bytes:
    words = text.lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_digest
    ones, step = np.zeros(64, np.int64), 1 << 15
    for at in range(0, len(last), step):
        spans = zip(starts[at : at + step], last[at : at + step], strict=False)
        hashes = np.frombuffer(b"".join([digest(joined[s:e], 42) for s, e in spans]), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * ones > len(last)).tobytes()


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """64-bit SimHash of a text's word shingles, as a signed long.

    ASCII letters count as lower case. A text with fewer words than a shingle is
    one shingle; one without words, or null, has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = b"".join(_bits(t.as_buffer().to_pybytes(), shingle) for t in texts)
        return pa.array(np.frombuffer(found, ">i8").astype(np.int64))

    return simhash.asNondeterministic()(utf8(text))


def _group_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Split the 64 bits into parts of equal width, bits that vary together in one part."""
    bits = np.unpackbits(sample.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.float64)
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    alike = np.abs(centred.T @ centred) / np.outer(spread, spread)
    free, groups = set(range(64)), []
    for p in range(parts):
        group = [max(free, key=lambda b: (alike[b, sorted(free)].sum(), -b))]
        free -= {*group}
        while len(group) < 64 * (p + 1) // parts - 64 * p // parts:
            group.append(max(free, key=lambda b: (alike[b, group].sum(), -b)))
            free.remove(group[-1])
        groups.append(group)
    return groups


def _masks(group: list[int], threshold: int) -> list[int]:
    """Masks that keep a part's bits but for each choice of ``threshold`` of them; none for -1."""
    if threshold < 0:
        return []
    bits = [1 << (63 - b) for b in group]
    return [sum(bits) - sum(off) for off in combinations(bits, threshold)]


def plan_probes(sample: np.ndarray, count: int, distance: int) -> list[int]:
    """Masks to probe so that no pair within ``distance`` bits is missed, at the lowest estimated cost."""
    best: tuple[float, list[int]] = (float("inf"), [])
    pairs_each = (count / max(1, len(sample))) ** 2
    for parts in range(1, min(distance + 1, 8) + 1):
        # cheapest[s]: cost and masks of the parts so far whose thresholds, each plus one, add up to s
        cheapest: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in _group_bits(sample, parts):
            options = []
            for threshold in range(-1, min(distance, 1 if len(group) > 8 else 0) + 1):
                masks = _masks(group, threshold)
                cost = float(PROBE_COST * count * len(masks))
                for mask in masks:
                    alike = np.unique(sample & np.uint64(mask), return_counts=True)[1].astype(np.float64)
                    # One pair at least, so that a small sample doesn't make a part look free.
                    cost += pairs_each * max((alike * (alike - 1)).sum() / 2, 2.0 ** -len(group) * len(sample) ** 2 / 2)
                options.append((threshold + 1, cost, masks))
            following: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, masks) in cheapest.items():
                for more, price, own in options:
                    if used + more <= distance + 1 and cost + price < following.get(used + more, (float("inf"),))[0]:
                        following[used + more] = (cost + price, masks + own)
            cheapest = following
        best = min(best, cheapest.get(distance + 1, best), key=lambda x: x[0])
    return best[1]


def _near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= distance


def _links(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected among the fingerprints of one large group.

    Every fingerprint is taken once and compared with those not reached yet, so
    a dense group of n gives n - 1 links instead of n * n.
    """
    open_, reached = prints, []
    while len(open_) or reached:
        if not reached:
            reached, open_ = [open_[0]], open_[1:]
        one = reached.pop()
        near = _near(open_, one, distance)
        if near.any():
            yield np.full(near.sum(), one), open_[near]
            reached.extend(open_[near])
            open_ = open_[~near]


def _compare(distance: int):
    """Links within each run of equal keys; rows come sorted by key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, np.int64)] * 4

        def links(columns: list[np.ndarray]) -> pa.RecordBatch:
            prints = columns[3].view(np.uint64)
            new = np.ones(len(prints), bool)
            new[1:] = np.any([c[1:] != c[:-1] for c in columns[:3]], axis=0)
            starts = np.flatnonzero(new)
            sizes = np.diff(np.append(starts, len(prints)))
            size_of = np.repeat(sizes, sizes)
            group = np.repeat(starts, sizes)
            found = [(prints[:0], prints[:0])]
            small = np.flatnonzero(size_of <= 8)
            for apart in range(1, 8):
                one = small[small + apart < len(prints)]
                one = one[group[one] == group[one + apart]]
                one = one[_near(prints[one], prints[one + apart], distance)]
                found.append((prints[one], prints[one + apart]))
            for start, size in zip(starts[sizes > 8].tolist(), sizes[sizes > 8].tolist(), strict=True):
                found.extend(_links(prints[start : start + size], distance))
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
            pairs = np.unique(np.stack([a, b]), axis=1)
            return pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

        for batch in batches:
            columns = [np.concatenate([k, c.to_numpy(zero_copy_only=False)]) for k, c in zip(kept, batch.columns, strict=True)]
            last = np.all([c == c[-1] for c in columns[:3]], axis=0)
            cut = len(last) - int(last[::-1].argmin()) if not last.all() else 0
            kept = [c[cut:] for c in columns]
            if cut:
                yield links([c[:cut] for c in columns])
        if len(kept[0]):
            yield links(kept)

    return run


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``distance`` bits of each other.

    Not every close pair is listed, but every two that chains of close pairs
    connect are connected by links as well.
    """
    spark = prints.sparkSession
    count = prints.count()
    drawn = prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE).collect()
    sample = np.array([r.fingerprint for r in drawn], np.int64).view(np.uint64)
    masks = np.array(plan_probes(sample, count, distance) if count > 1 else [], np.uint64).view(np.int64).tolist()
    if not masks:
        return spark.createDataFrame([], "a long, b long")
    probes = F.array(*[F.lit(m).cast("long") for m in masks])
    keyed = prints.select("fingerprint", F.posexplode(probes).alias("mask", "bits")).select(
        F.col("mask").cast("long").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("bits")).alias("key"), "fingerprint"
    )
    # Groups above CELL are dealt over chunks; each pair of chunks meets in one cell.
    large = keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where(F.col("n") > CELL)
    chunks = F.ceil(F.col("n") / CELL).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), chunks).cast("int")
    cells = F.when(F.col("n").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(
            F.sequence(F.lit(0), chunks - 1),
            lambda other: F.greatest(own, other).cast("long") * chunks + F.least(own, other),
        )
    )
    dealt = keyed.join(large, ["mask", "key"], "left").select("mask", "key", F.explode(cells).alias("cell"), "fingerprint")
    by_key = dealt.repartition("mask", "key", "cell").sortWithinPartitions("mask", "key", "cell")
    return by_key.mapInArrow(_compare(distance), "a long, b long")


def near_duplicates(docs: DataFrame, text: Column, shingle: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    component_id is the smallest doc_id reachable over links, the document's own
    included. Texts without words, null ones too, share fingerprint 0 and link
    like any other. Equal fingerprints are searched once, however many
    documents carry them.
    """
    marked = stored(docs.select("doc_id", fingerprint(text, shingle).alias("fingerprint")), "fingerprints")
    classes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "classes")
    found = connected_components(link_fingerprints(classes.select("fingerprint"), distance))
    rooted = classes.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(least, "root").select("fingerprint", "component_id")
    shown = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return marked.join(components, "fingerprint").select("doc_id", shown.alias("fingerprint"), "component_id")
