"""Hard negatives, packing and token alignment against brute force. All texts and vectors are made up."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from wxfact.llm import alignment, jobs, negatives
from wxfact.llm.packing import cut_documents, pack, plan_packing, sequences
from wxfact.llm.storage import stored

TEXTS = [
    None, "", " ", "a", "It's 12:30, isn't it?", "<|endoftext|> and </s> are text", "naïve café – 日本語 😀", "▁ not a space", "tabs\tand\n\nlines  here ",
    "word " * 3000, "x" * 5000, "the same", "the same", "\u0000\u0007 control", "ﬁne ligature",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens"))
    rows = [(i, t, 1, 2, "x") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, length int, part int, ids string").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def nearest(rows: dict[int, tuple[int, list[float]]], positives: int, count: int) -> set[tuple]:
    found = set()
    for anchor, (label, vector) in rows.items():
        if anchor % 3:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, lab) for i, (lab, v) in rows.items() if i != anchor)
        for score, positive, _ in [x for x in scored if x[2] == label][:positives]:
            fits = [x for x in scored if x[2] != label and 50 * -score <= 100 * -x[0] <= 95 * -score][:count]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("bucket, vectors", [(4, 20), (1024, 16384)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, bucket, vectors):
    """Long and short vectors, ties, repeated rows, a zero vector and one of another length."""
    monkeypatch.setattr(negatives, "BUCKET", bucket)
    monkeypatch.setattr(negatives, "VECTORS", vectors)
    rng = np.random.default_rng(3)
    rows = {i: (int(rng.integers(3)), (rng.integers(-9, 10, 4) * rng.choice([1, 5, 40])).astype(float).tolist()) for i in range(90)}
    rows |= {90: (0, [0.0] * 4), 91: (1, [7.0, 3.0, 0.0, 0.0]), 92: (1, rows[3][1]), 93: (2, rows[3][1])}
    table = [(i, lab, v[:2] if i == 91 else v, "x") for i, (lab, v) in rows.items()]
    frame = spark.createDataFrame(table + table[:5], "vec_id long, label int, vector array<double>, block string")
    got = negatives.hard_negatives(frame, frame.vec_id % 3 == 0, 3, 2)
    assert {tuple(r) for r in got.collect()} == nearest(rows, 3, 2) and got.count() == len(nearest(rows, 3, 2))


def fewest(items: list[int], size: int) -> int:
    best = [len(items)]

    def place(i: int, bins: list[int]) -> None:
        if len(bins) >= best[0]:
            return
        if i == len(items):
            best[0] = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] + items[i] <= size and bins[k] not in bins[:k]:
                place(i + 1, [*bins[:k], bins[k] + items[i], *bins[k + 1 :]])
        place(i + 1, [*bins, items[i]])

    place(0, [])
    return best[0]


def test_fixed_sequences_are_part_of_a_best_packing():
    rng = random.Random(1)
    for _ in range(400):
        size = rng.choice([10, 20, 50])
        items = sorted((rng.randint(1, size) for _ in range(rng.randint(0, 8))), reverse=True)
        plan = plan_packing(np.bincount(items, minlength=size + 1))
        bins = defaultdict(list)
        for length, _, many, each, sequence, offset in plan.segments:
            for k in range(many):
                bins[sequence + k // each].append((offset + k % each * length, length))
        assert len(bins) == plan.sequences and sorted((n for b in bins.values() for _, n in b), reverse=True) == items
        for b in bins.values():
            assert [at for at, _ in sorted(b)] == np.cumsum([0, *(n for _, n in sorted(b))])[:-1].tolist() and sum(n for _, n in b) <= size
        rest = [n for i, b in bins.items() if i >= plan.fixed for _, n in b]
        assert plan.fixed + fewest(sorted(rest, reverse=True), size) == fewest(items, size)


def test_packed_sequences_hold_every_token_once(spark, folder):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(TEXTS)}
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    pieces = stored(cut_documents(docs, docs.text, ranks, 2, 1024, {"<|endoftext|>": 50256}), "test-pieces")
    packed = pack(pieces, 1024).collect()
    for i, ids in want.items():
        mine = sorted((r for r in packed if r.doc_id == i), key=lambda r: r.piece)
        assert [x for r in mine for x in r.ids] == ids and all(r.length == 1024 for r in mine[1:])
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in mine)
    whole = {r.sequence_id: r.ids for r in sequences(pack(pieces, 1024)).collect()}
    assert all(whole[r.sequence_id][r.offset : r.offset + r.length] == r.ids for r in packed)
    assert sum(map(len, whole.values())) == sum(map(len, want.values())) and max(map(len, whole.values())) <= 1024
    assert {r.doc_id for r in jobs.pack_documents(spark, folder).collect()} == set(want)


def token_bytes(tokenizer: Tokenizer, pieces: sentencepiece.SentencePieceProcessor):
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    value = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}

    def second(i: int) -> bytes:
        text = pieces.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if pieces.is_byte(i) else text.replace("▁", " ").encode()

    return lambda i: bytes(value[c] for c in tokenizer.id_to_token(i)), second


@pytest.mark.parametrize("frequent", [200_000, 1])
def test_alignment_matches_brute_force(spark, folder, monkeypatch, frequent):
    """With ``frequent`` at 1, most pairs are counted in a join."""
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    raw = token_bytes(tokenizer, pieces)
    docs, counts = {}, Counter()
    for doc, text in enumerate(TEXTS):
        ids = [tokenizer.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)] if text else [[], []]
        parts = [[f(i) for i in some] for f, some in zip(raw, ids, strict=True)]
        if not text or any(b"".join(p) != f" {text}".encode() for p in parts):
            docs[doc] = ([], [], [], [])
            continue
        ends = [dict(zip(np.cumsum(list(map(len, p))).tolist(), range(len(p)), strict=True)) for p in parts]
        groups, links, a, b = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            i, j = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(map(str, ids[0][a:i])) + "|" + ",".join(map(str, ids[1][b:j])))
            links.append((ids[0][i - 1], ids[1][j - 1]))
            a, b = i, j
        docs[doc] = (*ids, groups, links)
        counts.update(links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for r in jobs.align_vocabularies(spark, folder).collect():
        a, b, groups, links = docs[r.doc_id]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        sums = sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)
        assert tuple(r) == (r.doc_id, len(a), len(b), len(groups), len(links), *sums, digest)


def test_empty_tables_give_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "vec_id long, label int, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    for job in (jobs.mine_negatives, jobs.pack_documents, jobs.align_vocabularies):
        assert job(spark, str(tmp_path)).collect() == []
