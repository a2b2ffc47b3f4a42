"""Class-based language model: clustering, base scores by a plain count, and held-out gain."""

import math
import re
import zlib
from collections import Counter

import numpy as np

from tabforge.llm import perplexity


def information(pairs, own, classes):
    member = np.eye(classes)[own]
    table = member.T @ pairs @ member
    xlogx = lambda x: (x * np.log(np.maximum(x, 1e-9))).sum()
    return xlogx(table) - xlogx(table.sum(0)) - xlogx(table.sum(1))


def test_exchange_ends_where_no_single_move_helps():
    pairs = np.random.default_rng(3).poisson(0.7, (25, 25)).astype(float)
    own = perplexity.exchange(pairs, 5, passes=60)
    best = information(pairs, own, 5)
    for unit in range(24):
        for new in range(4):
            moved = own.copy()
            moved[unit] = new
            assert information(pairs, moved, 5) <= best + 1e-6


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def check_base(docs, scored):
    count = Counter()
    for i, text in docs:
        if zlib.crc32(str(i).encode()) % 7 != 2:
            count.update([*words_of(text), "\n"])
    total, distinct = sum(count.values()), len(count)
    for i, text in docs:
        own, r = [*words_of(text), "\n"], scored[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(count[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in own), rel_tol=1e-9)
        assert r.held_out == (zlib.crc32(str(i).encode()) % 7 == 2)


def test_documents(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    scored = {r.doc_id: r for r in perplexity.document_perplexity(spark, sf001).collect()}
    check_base(docs, scored)
    held = [r for r in scored.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_odd_rows(spark, tmp_path):
    docs = [(1, None), (2, ""), (3, "A a É é  b\n"), (4, "long text " * 50000), (5, "a b"), (6, "a b"), (7, "x"), (8, "a b c")]
    for name, rows in (("some", docs), ("none", [])):
        spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int").write.parquet(
            f"{tmp_path}/{name}/documents.parquet")
        scored = {r.doc_id: r for r in perplexity.document_perplexity(spark, f"{tmp_path}/{name}").collect()}
        assert len(scored) == len(rows)
        check_base(rows, scored)
