"""Token ids of a corpus as Parquet files that can be read in part.

Each document is a row: its id, how many ids it has, and the ids as a list
column. Rows lie in ascending doc_id order, so page indexes find a range of
documents; ids are dictionary-encoded, and row groups are small enough to read a
few documents without the rest. Readers of lengths never touch the ids.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wxfact.llm.storage import work_folder
from wxfact.llm.text import Memory, utf8

ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 64 << 10
# Encoded words that a worker remembers, about.
REMEMBERED = 200_000
# Stands between words that are encoded in one call: a control character that texts hardly hold, with an id of its own.
MARK = b"\x01"


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, word by word.

    With such a tokenizer the ids of a text are those of its words, so each word
    is encoded once and remembered while it keeps coming up.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.known = Memory(self._ids, REMEMBERED)
        self.mark = np.frombuffer(self._ids(MARK), "<u4")[0]

    def _ids(self, words: bytes) -> bytes:
        encoded = self.tokenizer.encode_batch_fast([words.decode()], add_special_tokens=False)
        return np.array(encoded[0].ids, "<u4").tobytes()

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of ``words``, encoded in one call, which takes less than half the time of one each."""
        ids = self._ids((b" " + MARK + b" ").join(words))
        ends = (4 * np.flatnonzero(np.frombuffer(ids, "<u4") == self.mark)).tolist()
        starts = [0, *(e + 4 for e in ends)]
        self.known.update(zip(words, (ids[a:b] for a, b in zip(starts, [*ends, len(ids)], strict=True)), strict=True))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        words = [t.split() for t in texts]
        self.known.trim()
        # Words that hold the mark themselves are encoded alone, when they are looked up.
        new = [w for w in set().union(*words).difference(self.known) if w not in self.known.older and MARK not in w]
        for at in range(0, len(new), 64):
            self._learn(new[at : at + 64])
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=2)
def _encoder(name: str) -> WordEncoder:
    return WordEncoder(SparkFiles.get(name))


def token_ids(text: Column, tokenizer: str, end_id: int) -> Column:
    """Ids (array<int>) of a text with ``end_id`` after them; only that for a null or empty text.

    ``tokenizer`` is the name of a file sent with ``SparkContext.addFile``, for
    the tokenizers library; it must drop white space and lower-case.
    """
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder, found = _encoder(tokenizer), []
        for at in range(0, len(texts), 256):
            # The tokenizer lower-cases; doing so first leaves fewer words. Special tokens start with "<|" and are case-sensitive.
            some = [t if b"<|" in t else t.lower() for t in texts[at : at + 256].to_pylist()]
            found += [x + end for x in encoder.encode(some)]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return ids.asNondeterministic()(utf8(text))


def write_tokens(docs: DataFrame, text: Column, tokenizer_path: str, end_id: int, path: str | None = None) -> str:
    """Write doc_id, n_tokens and ids of all documents in ascending doc_id order; returns the folder.

    File names follow the order too. Rows with equal ids stay, side by side.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    path = path or work_folder(spark, "tokens")
    ordered = docs.select("doc_id", text.alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.select("doc_id", token_ids(F.col("text"), tokenizer_path.rpartition("/")[2], end_id).alias("ids"))
    (
        encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")
        .write.option("compression", "zstd")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.dictionary.page.size", 1 << 20)
        .option("parquet.writer.version", "PARQUET_2_0")
        .parquet(path)
    )
    return path


def read_lengths(tokens: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before) and n_tokens, without reading any ids.

    Running sums stay within a file; over the files go only their totals.
    """
    rows = tokens.select(
        "doc_id", "n_tokens", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    files = rows.groupBy("_file").agg(F.sum("n_tokens").alias("_sum"), F.min("doc_id").alias("_first"))
    # Files that share a doc_id may start alike; then the name decides.
    before = F.sum("_sum").over(Window.orderBy("_first", "_file")) - F.col("_sum")
    offsets = F.broadcast(files.select("_file", before.alias("_before")))
    inside = F.sum("n_tokens").over(Window.partitionBy("_file").orderBy("_row")) - F.col("n_tokens")
    summed = rows.withColumn("_inside", inside).join(offsets, "_file")
    return summed.select("doc_id", (F.col("_before") + F.col("_inside")).alias("start"), "n_tokens", "_file", "_row")


def ids_crc32(ids: Column) -> Column:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def crc(lists: pa.Array) -> pa.Array:
        ends = lists.offsets.to_numpy()
        data = memoryview(np.ascontiguousarray(lists.values.to_numpy().astype("<u4", copy=False))).cast("B")
        return pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())

    return crc(ids)
