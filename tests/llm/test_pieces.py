"""SentencePiece encoding and decoding against the library itself."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from tabforge.llm import pieces

TEXTS = [None, "", " ", "a  b ", "\n\thi\n\n there", "▁a", "café é", "\U0001F600 x​y", "<s> </s> <0x41>",
         "aaaa aaaaaaaaaaaaaaaaaaa", "x" * 5000, "the quick brown fox " * 300, "a b", "=====----====", "漢字" * 200]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())


@pytest.fixture(scope="module")
def table():
    return pieces.PieceTable(pieces.default_model())


def test_random_strings_encode_as_the_library_does(library, table):
    rng = random.Random(5)
    alphabet = list("aaaeeeinorst   \n.,-_=0123ABCéßñ漢Ж▁​\U0001F600")
    texts = ["".join(rng.choices(alphabet[:rng.randint(2, len(alphabet))], k=rng.randint(1, 60))) for _ in range(3000)]
    assert table.encoder()(texts).to_pylist() == library.encode(texts)


def test_any_ids_decode_as_the_library_does(library, table):
    rng = random.Random(6)
    for _ in range(2000):
        ids = [rng.choice([rng.randrange(3, 32000), rng.randrange(3, 259)]) for _ in range(rng.randint(0, 9))]
        assert table.decode(pa.array([ids], pa.list_(pa.int32()))) == [library.decode(ids)], ids


def test_documents(spark, library, sf0001, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in pieces.encode_and_decode(docs, pieces.default_model()).collect()}
    for i, t, _ in rows:
        want = library.encode(t or "")
        assert got[i].ids == want + [2] and got[i].decoded == library.decode(want)
        assert got[i].text == t
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert pieces.subword_round_trip(spark, f"{tmp_path}/none").count() == 0
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for r in pieces.subword_round_trip(spark, sf0001).collect():
        ids = library.encode(texts[r.doc_id]) + [2]
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
