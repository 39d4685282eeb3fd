"""Reshard a table so that shards get equal bytes and as little as possible moves.

Every old shard is cut into blocks: a large document is a block of its own, the
others are grouped by a hash of their id. A minimum-cost flow from old shard
sizes to new capacities, in which only bytes that change shards cost anything,
says how many bytes go where; whole blocks then carry them out. Only shards
that gain or lose a block are written again.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxfact.llm.flow import FlowGraph
from wxfact.llm.storage import stored, work_folder

# A block holds about a thousandth of a shard, so shards * GRAIN blocks plus one
# for each old shard bound what planning holds in the driver program.
GRAIN = 1000


def plan_transfers(old_sizes: dict[int, int], shards: int) -> dict[int, dict[int, int]]:
    """Bytes that each old shard gives to each new one; the fewest possible change shards.

    The largest old shards live on as new shards 0, 1, ...; others are dissolved.
    """
    total = sum(old_sizes.values())
    capacity = [total // shards + (j < total % shards) for j in range(shards)]
    home = {old: j for j, old in enumerate(sorted(old_sizes, key=lambda o: (-old_sizes[o], o))[:shards])}
    graph = FlowGraph()
    stay, leave, enter = {}, {}, {}
    for old, size in old_sizes.items():
        graph.arc("start", ("old", old), size)
        leave[old] = graph.arc(("old", old), "moving", size, 1)
        if old in home:
            stay[old] = graph.arc(("old", old), ("new", home[old]), size)
    for j, room in enumerate(capacity):
        enter[j] = graph.arc("moving", ("new", j), room)
        graph.arc(("new", j), "end", room)
    graph.solve("start", "end")

    moves: dict[int, dict[int, int]] = {old: {home[old]: graph.flow(stay[old])} if old in home else {} for old in old_sizes}
    free = [(j, n) for j in range(shards) if (n := graph.flow(enter[j]))]
    for old in home | dict.fromkeys(old_sizes):
        left = graph.flow(leave[old])
        while left:
            j, room = free.pop()
            moves[old][j] = moves[old].get(j, 0) + min(left, room)
            if room > left:
                free.append((j, room - left))
            left -= min(left, room)
    return moves


def place_blocks(blocks: list[tuple], transfers: dict[int, dict[int, int]]) -> list[int]:
    """A new shard for each block (old shard, ..., bytes), largest blocks first.

    Each goes where most of its old shard's transfers are still open.
    """
    left = {old: dict(to) or {0: 0} for old, to in transfers.items()}
    placed = [0] * len(blocks)
    for i in sorted(range(len(blocks)), key=lambda i: (-blocks[i][-1], blocks[i])):
        to = left[blocks[i][0]]
        placed[i] = max(to, key=lambda j: (to[j], -j))
        to[placed[i]] -= blocks[i][-1]
    return placed


def reshard(docs: DataFrame, old_shard: Column, size: Column, shards: int) -> DataFrame:
    """Spread ``docs`` over ``shards`` shards of nearly equal ``size`` and return them as rewritten.

    ``old_shard`` (long) tells where a row lies now. Returns the columns of
    ``docs`` with ``shard`` and ``slot``, the row's place in its shard from 0;
    columns of these names are replaced. Rows of shards that keep exactly what
    they had are read from where they lie; all others are written to one folder
    per shard in the shared work folder. Rows with equal ids move together if
    they lie in the same old shard. An empty table gives no rows.
    """
    spark = docs.sparkSession
    sized = stored(docs.select("doc_id", old_shard.alias("old"), size.cast("long").alias("size")), "shard-sizes")
    total = sized.agg(F.sum("size")).first()[0] or 0
    large = max(1, total // (shards * GRAIN))
    per_old = sized.groupBy("old").agg(
        F.sum("size").alias("size"), F.sum(F.when(F.col("size") <= large, F.col("size")).otherwise(0)).alias("small")
    )
    old_sizes, parts = {}, []
    for r in per_old.collect():
        old_sizes[r.old] = r["size"]
        parts.append((r.old, 1 + r.small // large))
    transfers = plan_transfers(old_sizes, shards)

    # A document is in the block of its id if it is large, else in one of its old shard's hashed blocks.
    parts_table = F.broadcast(spark.createDataFrame(parts, "_old long, _parts long"))

    def in_block(df: DataFrame, old: Column, size: Column) -> DataFrame:
        own = size > large
        key = F.when(own, F.col("doc_id")).otherwise(F.pmod(F.xxhash64("doc_id"), "_parts"))
        joined = df.withColumn("_old", old).join(parts_table, "_old")
        return joined.withColumn("_own", own).withColumn("_key", key).drop("_parts")

    summed = in_block(sized, F.col("old"), F.col("size")).groupBy("_old", "_own", "_key").agg(F.sum("size").alias("size"))
    blocks = [tuple(r) for r in summed.collect()]
    placed = place_blocks(blocks, transfers)

    sources, leaving = defaultdict(set), set()
    for (old, *_), shard in zip(blocks, placed, strict=True):
        sources[shard].add(old)
    for old in old_sizes:
        if sum(old in olds for olds in sources.values()) > 1:
            leaving.add(old)
    kept = [s for s, olds in sources.items() if len(olds) == 1 and not olds & leaving]

    rows = [(*block[:3], shard) for block, shard in zip(blocks, placed, strict=True)]
    plan = F.broadcast(spark.createDataFrame(rows, "_old long, _own boolean, _key long, _shard int"))
    columns = [c for c in docs.columns if c not in ("shard", "slot")]

    def assigned(df: DataFrame) -> DataFrame:
        return in_block(df, old_shard, size).join(plan, ["_old", "_own", "_key"])

    moving = assigned(docs).where(~F.col("_shard").isin(kept)) if kept else assigned(docs)
    written = moving.select(*columns, F.col("_shard").alias("shard")).hint("rebalance", "shard")
    path = work_folder(spark, "shards")
    written.write.option("compression", "zstd").partitionBy("shard").parquet(path)
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    result = spark.read.schema(written.schema).parquet(path).select(*columns, "shard", *place)
    if kept:
        still = assigned(docs.select("*", *place)).where(F.col("_shard").isin(kept))
        result = result.unionByName(still.select(*columns, F.col("_shard").alias("shard"), "_file", "_row"))
    return _with_slots(result)


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number each shard's rows by file and place in the file, from sums over files only."""
    files = rows.groupBy("shard", "_file").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("shard").orderBy("_file")) - F.col("_rows")
    offsets = files.select("shard", "_file", before.alias("_before"))
    numbered = rows.join(F.broadcast(offsets), ["shard", "_file"])
    return numbered.withColumn("slot", F.col("_before") + F.col("_row")).drop("_file", "_row", "_before")
