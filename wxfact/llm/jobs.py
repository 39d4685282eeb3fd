"""Each corpus operation applied to the tables of a folder.

Every function takes a session and the folder that holds ``documents`` and the
other tables as Parquet, works on the whole table and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxfact.llm.alignment import align_tokens, rate_links, same_bytes
from wxfact.llm.languages import identify, train
from wxfact.llm.mixing import pattern_of, plan_mix, with_copies
from wxfact.llm.negatives import hard_negatives
from wxfact.llm.packing import cut_documents, pack
from wxfact.llm.pieces import decode, encode, ship
from wxfact.llm.pseudonyms import pseudonymise, secret_key
from wxfact.llm.quality import base_failed, count_rules, first_failure, order_rules, text_rules, with_counts
from wxfact.llm.scoring import score_texts
from wxfact.llm.shards import reshard
from wxfact.llm.simhash import near_duplicates
from wxfact.llm.storage import stored
from wxfact.llm.text import count_words
from wxfact.llm.token_files import ids_crc32, read_lengths, write_tokens
from wxfact.llm.topk import top_k, usable

SOURCE_WEIGHTS = (3, 1, 2)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources takes from each document.

    The mix holds 150 % of all words; sources weigh 3, 1 and 2 in turn.
    """
    docs = _table(spark, root, "documents")
    sized = stored(
        docs.select("doc_id", "source", pattern_of(F.array("source")).alias("pattern"), count_words(F.col("text")).alias("size")),
        "mix-sizes",
    )
    mix = plan_mix(sized, SOURCE_WEIGHTS)
    by_source = F.broadcast(mix.sources.withColumn("pattern", pattern_of(F.array("source"))).drop("source"))
    return (
        with_copies(sized, mix, F.col("pattern"))
        .join(by_source, "pattern")
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
    )


def reshard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents moved from the table's present files to 40 shards of equal bytes, as read back from the shards."""
    docs = _table(spark, root, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    rows = reshard(docs, F.xxhash64("_metadata.file_name"), size, 40)
    return rows.select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash and the smallest id among its near duplicates."""
    return near_duplicates(_table(spark, root, "documents"), F.col("text"))


def label_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = train(docs.where(~held_out), F.col("text"), F.col("lang"))
    labelled = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found"))
    return labelled.select("doc_id", "held_out", "found.lang_pred", "found.score", "found.spans")


def pseudonymise_documents(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms; ``changed`` marks those that had any.

    Without a ``key``, that of ``pseudonyms.secret_key`` is used.
    """
    docs = _table(spark, root, "documents").withColumn("_safe", pseudonymise(F.col("text"), key or secret_key()))
    changed = F.coalesce(F.col("text") != F.col("_safe"), F.lit(False))
    return docs.select("doc_id", F.col("_safe").alias("text"), changed.alias("changed"))


def filter_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, line and repetition counts of every document, and whether the quality rules keep it."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    by_text = text_rules(F.col("text"))
    counted = with_counts(docs)
    order = order_rules(counted, by_text)
    rules = by_text | count_rules()
    failure = F.when(base_failed(), F.lit("base")).otherwise(first_failure(rules, [*order, *count_rules()]))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return counted.select("doc_id", *counts, base_failed().alias("base_failed"), failure.alias("failure")).withColumn(
        "kept", F.col("failure").isNull()
    )


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors, by inner product of integer components, of every fiftieth vector."""
    rows = _table(spark, root, "embeddings").where(usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    return top_k(rows.select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0, 5)


def mine_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every fiftieth vector.

    So that negatives of several labels lie near, every seventh vector first takes the next label.
    """
    rows = _table(spark, root, "embeddings").where(usable(F.col("embedding")) & F.col("label").isNotNull())
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.select("vec_id", label.alias("label"), whole.alias("vector")), F.col("vec_id") % 50 == 0)


def write_token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token files of all documents, and where each document's ids lie in them.

    ``tokenizers`` is the folder of tokenizer files, TOKENIZER_DIR by default.
    """
    file = f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    tokens = spark.read.schema("doc_id long, n_tokens long, ids array<int>").parquet(
        write_tokens(_table(spark, root, "documents"), F.col("text"), file, end_id=2)
    )
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    sums = tokens.select(*place, ids_crc32(F.col("ids")).alias("ids_crc32"))
    return read_lengths(tokens).join(sums, ["_file", "_row"]).select("doc_id", "start", "n_tokens", "ids_crc32")


def encode_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and the text that decoding them gives back."""
    model = ship(spark, f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    docs = _table(spark, root, "documents").select("doc_id", encode(F.col("text"), model).alias("piece_ids"))
    return docs.select("doc_id", "piece_ids", decode(F.col("piece_ids"), model).alias("decoded"))


def score_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Language-model score of every document; one in five is held out from training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1
    file = f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    scored = score_texts(_table(spark, root, "documents"), F.col("text"), ~held_out, file, start_id=49406, end_id=49407)
    return scored.withColumn("held_out", ~F.col("learnt")).drop("learnt")


def pack_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where the tokens of every document lie in sequences of 1024."""
    ranks = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    docs, special = _table(spark, root, "documents"), {"<|endoftext|>": 50256}
    pieces = cut_documents(docs, F.col("text"), ranks, end_id=2, size=1024, special=special, with_ids=False)
    return pack(stored(pieces.drop("ids"), "pieces"), 1024)


def align_vocabularies(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model"
    aligned = stored(align_tokens(_table(spark, root, "documents"), F.col("text"), *files, with_groups=False), "aligned")
    return rate_links(aligned.drop("groups"), same_bytes(*files)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
