"""From raw documents to token ids: the stages a corpus passes before training.

``run`` applies the stages of ``STAGES`` in order. Each takes the documents that
the one before kept, written as Parquet, and all but the last return documents
with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxfact.llm.jobs import SOURCE_WEIGHTS
from wxfact.llm.languages import UNDETERMINED, identify, train
from wxfact.llm.mixing import mixed
from wxfact.llm.pieces import encode, ship
from wxfact.llm.pseudonyms import pseudonymise, secret_key
from wxfact.llm.simhash import near_duplicates
from wxfact.llm.storage import stored
from wxfact.llm.text import count_words


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is found.

    A text in several languages stays. The model learns from the documents' own
    labels; if there are none, every document with a letter stays.
    """
    model = train(docs, F.col("text"), F.col("lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    labelled = docs.withColumn("_language", identify(F.col("text"), model))
    return labelled.where(F.col("_language.lang_pred") != UNDETERMINED).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows with the same doc_id are one document and stay together.
    """
    groups = near_duplicates(docs, F.col("text"))
    return docs.join(groups.where("doc_id > component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by pseudonyms and bring n_chars up to date."""
    safe = docs.withColumn("text", pseudonymise(F.col("text"), key=secret_key()))
    return safe.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else safe


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for."""
    return mixed(docs, F.array("source"), count_words(F.col("text")), SOURCE_WEIGHTS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document, with its language and source.

    The vocabulary is the file piece_bpe_32k.model of the folder TOKENIZER_DIR.
    """
    model = ship(spark, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return docs.select("doc_id", "lang", "source", encode(F.col("text"), model).alias("piece_ids"))


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("SentencePiece ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
