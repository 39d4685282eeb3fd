"""Each stage of the corpus pipeline on odd rows. All texts are made up."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, pattern string, size long, _language string"
WORDS = {"en": "the of and to in that was with for this from have", "de": "der die und nicht das ein für mit auf sich dem auch", "fr": "les des est dans que pour une sur pas plus avec sont"}


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(f"{w} {i} {w[i:]} {w[: 3 * i]}", lang) for i in range(1, 9) for lang, w in WORDS.items()]
    mixed = " ".join(WORDS.values())
    odd = [(None, "en"), ("", None), ("12 .. 34", "de"), (mixed, None), (mixed, None), (f"{mixed} ", None), ("mail me@mail.org now please", "en"), ("the of and " * 4000, "en")]
    rows = [(i, t, lang, ("a", "b", None)[i % 3], len(t or ""), "x", 1, "y") for i, (t, lang) in enumerate([*texts, *odd])]
    return spark.createDataFrame(rows, SCHEMA)


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_texts_without_a_language_go_and_mixed_ones_stay(spark, docs):
    assert ids(pipeline.keep_known_languages(spark, docs, "")) == [i for i in range(32) if i not in (24, 25, 26)]


def test_one_of_equal_texts_stays(spark, docs):
    kept = ids(pipeline.keep_one_of_each(spark, docs, ""))
    assert 27 in kept and not {28, 29} & set(kept) and {30, 31} < set(kept)


def test_personal_data_goes_and_all_rows_stay(spark, docs):
    before = {r.doc_id: r.text for r in docs.collect()}
    after = {r.doc_id: r for r in pipeline.hide_personal_data(spark, docs, "").collect()}
    assert [i for i, r in after.items() if r.text != before[i]] == [30] and "me@mail.org" not in after[30].text
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in after.values()) and len(after) == len(before)


def test_the_mix_repeats_documents_at_most_twice(spark, docs):
    mixed = pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert max(Counter(ids(mixed)).values()) <= 2


def test_ids_are_those_of_the_vocabulary(spark, docs):
    library = sentencepiece.SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in pipeline.encode_documents(spark, docs, "").collect():
        assert r.piece_ids == library.encode(texts[r.doc_id] or "")


@pytest.mark.parametrize("rows", [0, 32])
def test_all_stages_in_a_row(spark, docs, tmp_path, rows):
    docs.limit(rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = pipeline.run(spark, str(tmp_path)).collect()
    assert bool(found) == bool(rows) and all(r.piece_ids for r in found)
