"""Pack documents into as few training sequences of a fixed length as possible.

Documents longer than a sequence are cut; every piece then has a length of 1 to
``size`` tokens, and the number of pieces of each length is all that a plan needs.
So the plan is made from those counts alone and says for each length where its
first, second, ... piece goes, while the pieces themselves stay on the cluster.

The plan first fixes sequences that no other choice can beat (Martello and Toth's
dominance): the longest remaining piece with the one set of others that could
take the place of any other set beside it. What is left goes, longest first, to the
fullest sequence that has room.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxfact.llm.ranks import shipped_encoder
from wxfact.llm.storage import stored
from wxfact.llm.text import utf8

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>, part int, nth long"


def cut_documents(
    docs: DataFrame, text: Column, ranks_path: str, end_id: int, size: int, special: dict[str, int] | None = None, with_ids: bool = True
) -> DataFrame:
    """Token ids of each document with ``end_id`` after them, cut into pieces of ``size`` ids.

    Only longer documents are cut, and only their first piece may be shorter. A
    null text counts as empty. ids is null unless ``with_ids``. part and nth
    number the pieces of one length.
    """
    docs.sparkSession.sparkContext.addFile(ranks_path)
    name, own = ranks_path.rpartition("/")[2], tuple((special or {}).items())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shipped_encoder(name, own), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        end = np.array([end_id], "<u4")
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                ids = [np.append(encoder.encode(t.as_buffer().to_pybytes().decode()), end).astype("<u4", copy=False) for t in rows["text"]]
                tokens = np.fromiter(map(len, ids), np.int64, len(ids))
                pieces = -(-tokens // size)
                doc = np.repeat(np.arange(len(ids)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = (tokens - (pieces - 1) * size)[doc]
                start = np.where(piece == 0, 0, first + (piece - 1) * size)
                length = np.where(piece == 0, first, size)
                order = np.argsort(length, kind="stable")
                same = length[order]
                nth = np.empty(len(doc), np.int64)
                nth[order] = seen[same] + np.arange(len(doc)) - np.searchsorted(same, same)
                seen += np.bincount(length, minlength=size + 1)
                sums = [zlib.crc32(ids[d][s : s + n]) for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True)]
                if with_ids:  # pieces in order are the documents' ids in order
                    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *length]), pa.int32()), pa.array(np.concatenate(ids).view("<i4")))
                else:
                    lists = pa.nulls(len(doc), pa.list_(pa.int32()))
                columns = [rows["doc_id"].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length)]
                columns += [pa.array(sums, pa.int64()), lists, pa.array(np.full(len(doc), part), pa.int32()), pa.array(nth)]
                yield pa.record_batch(columns, names=[c.split()[0] for c in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8(text).alias("text")).mapInArrow(cut, PIECES)


@dataclass
class PackingPlan:
    """Where the pieces of each length go.

    A segment (length, first, many, each, sequence, offset) sends ``many`` pieces
    of one length, from number ``first`` on, into sequences from ``sequence`` on,
    ``each`` of them side by side from ``offset``.
    """

    size: int
    sequences: int = 0
    fixed: int = 0
    segments: list[tuple[int, int, int, int, int, int]] = field(default_factory=list)
    used: Counter[int] = field(default_factory=Counter)

    def put(self, length: int, many: int, each: int, sequence: int, offset: int) -> None:
        self.segments.append((length, self.used[length], many, each, sequence, offset))
        self.used[length] += many

    def fix(self, lengths: list[int], times: int) -> None:
        """``times`` new sequences that each hold one piece of every length in ``lengths``."""
        offset = 0
        for length, each in Counter(lengths).items():
            self.put(length, times * each, each, self.sequences, offset)
            offset += length * each
        self.sequences += times
        self.fixed += times


def _dominating(longest: int, left: np.ndarray, size: int) -> list[int] | None:
    """The pieces beside ``longest`` that could replace any others there; None if no set surely can.

    ``left`` counts the other pieces by length. Where k others at most fit, a set is
    sure if each other set splits into parts that are no longer than its members.
    """
    room = size - longest
    sizes = np.flatnonzero(left[: room + 1])
    if not len(sizes):
        return []
    if left[room]:
        return [room]
    least = np.repeat(sizes[:3], np.minimum(left[sizes[:3]], 3))[:3]
    first = int(sizes[-1])
    if len(least) < 2 or least[:2].sum() > room:
        return [first]
    if len(least) == 3 and least.sum() <= room:
        return None
    # The longest partner of each size, another piece of the same size only if there are two.
    at = np.searchsorted(sizes, room - sizes, "right") - 1
    at -= (at >= 0) & (sizes[at] == sizes) & (left[sizes] < 2)
    partner = np.where(at >= 0, sizes[at], 0)
    if (np.where(partner > 0, sizes + partner, 0)).max() <= first:
        return [first]
    second = int(partner[-1])
    if second and np.minimum(sizes, partner).max() <= second:
        return [first, second]
    return None


def plan_packing(counts: np.ndarray) -> PackingPlan:
    """A plan for ``counts[n]`` pieces of n tokens each, n from 1 to the length of a sequence."""
    size = len(counts) - 1
    plan, left = PackingPlan(size), counts.astype(np.int64)
    before = -1
    while before < plan.fixed:  # what was fixed may let more be fixed
        before = plan.fixed
        for longest in range(size, 0, -1):
            while left[longest]:
                left[longest] -= 1
                beside = _dominating(longest, left, size)
                left[longest] += 1
                if beside is None:
                    break
                chosen = Counter([longest, *beside])
                times = min(int(left[n]) // each for n, each in chosen.items())
                plan.fix([longest, *beside], times)
                for n, each in chosen.items():
                    left[n] -= times * each

    # Sequences with room, by how much: (first sequence, how many).
    rooms: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]
    for length in range(size, 0, -1):
        many = int(left[length])
        while many:
            room = next((r for r in range(length, size + 1) if rooms[r]), size)
            each = room // length
            if not rooms[room]:
                rooms[room].append((plan.sequences, -(-many // each)))
                plan.sequences += rooms[room][0][1]
            first, open_ones = rooms[room].pop()
            filled = min(open_ones, many // each) or 1
            each = min(each, many)
            plan.put(length, filled * each, each, first, size - room)
            many -= filled * each
            if filled < open_ones:
                rooms[room].append((first + filled, open_ones - filled))
            rooms[room - each * length].append((first, filled))
    return plan


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Add sequence_id and offset to stored ``pieces`` with length, part and nth, as ``cut_documents`` returns them.

    Only the number of pieces of each length reaches the driver, ``size`` numbers at most.
    """
    in_part = pieces.groupBy("length", "part").agg(F.count("*").alias("many"))
    before = F.sum("many").over(Window.partitionBy("length").orderBy("part")) - F.col("many")
    numbered = stored(in_part.withColumn("before", before), "piece-counts")
    counts = np.zeros(size + 1, np.int64)
    for row in numbered.groupBy("length").agg(F.sum("many").alias("many")).collect():
        counts[row.length] = row.many
    segments = np.array(sorted(plan_packing(counts).segments), np.int64).reshape(-1, 6)
    # Lengths and numbers in one sorted key.
    keys = (segments[:, 0] << 48) + segments[:, 1]

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(), number.to_numpy()
        _, first, _, each, sequence, offset = segments[np.searchsorted(keys, (length << 48) + number, "right") - 1].T
        nth = number - first
        return pa.StructArray.from_arrays([pa.array(sequence + nth // each), pa.array(offset + nth % each * length)], ["sequence_id", "offset"])

    placed = pieces.join(numbered.select("length", "part", "before"), ["length", "part"])
    placed = placed.withColumn("_place", place("length", F.col("nth") + F.col("before")))
    return placed.select(*[pieces[c] for c in pieces.columns if c not in ("part", "nth")], "_place.sequence_id", "_place.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and ids, from pieces with ids."""
    inside = F.sort_array(F.collect_list(F.struct("offset", "ids"))).getField("ids")
    return packed.groupBy("sequence_id").agg(F.flatten(inside).alias("ids"))
