"""Exact copies against plain grouping, and filters against what went into them."""

import hashlib
import re

import numpy as np
import pytest

from tabforge.llm import exact_copies


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(rows):
    groups = {}
    for key, text in rows:
        groups.setdefault(lower(text), []).append(key)
    return sorted((key, max(groups[lower(t)]), len(groups[lower(t)]), key == max(groups[lower(t)]), hashlib.sha256(lower(t).encode()).hexdigest())
                  for key, t in rows)


def groups(rows):
    return sorted((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows)


@pytest.mark.parametrize("size", [1, 2, 3, 1000])
@pytest.mark.parametrize("bits", [64, 57])
def test_filters_lose_nothing(size, bits):
    rng = np.random.default_rng(size)
    parts = [exact_copies.merge(x, np.ones(len(x), np.int64)) for x in (
        rng.integers(0, 1 << bits, size, np.uint64) & exact_copies._ones(bits - 1) | np.uint64(1), np.arange(size, dtype=np.uint64),
        np.zeros(size, np.uint64), exact_copies._ones(bits) - np.arange(size, dtype=np.uint64))]
    read = [exact_copies.unpack(exact_copies.pack(*p, bits), bits) for p in parts]
    for (prints, counts), (found, n) in zip(parts, read):
        assert (prints == found).all() and (counts == n).all()
    prints, counts = exact_copies.merge(*(np.concatenate(x) for x in zip(*read)))
    want, n = np.unique(np.concatenate([np.repeat(*p) for p in parts]), return_counts=True)
    assert (prints == want).all() and (counts == n).all()


def test_odd_rows(spark, monkeypatch):
    texts = [None, "", " ", "One", "one", "ONE", "É", "é", "x" * 300_000, "X" * 300_000, "x" * 300_001, "lone", *["same"] * 500, *map(str, range(300))]
    rows = [(i * 7 % 1009 - 5, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 1, "p") for r in rows], "doc_id long, text string, keep_id int, part string").repartition(7)
    assert groups(exact_copies.group_exact(docs).collect()) == plain(rows)
    monkeypatch.setattr(exact_copies, "FILTER", 50)  # many ranges of fingerprints
    assert groups(exact_copies.group_exact(docs).collect()) == plain(rows)
    kept = exact_copies.drop_exact(docs)
    assert kept.columns == docs.columns and {lower(r.text) for r in kept.collect()} == {lower(t) for t in texts}
    assert kept.count() == len({lower(t) for t in texts})
    assert exact_copies.group_exact(docs.limit(0)).count() == 0
    twice = exact_copies.group_exact(docs.where("text = 'lone'").union(docs.where("text = 'lone'"))).collect()
    assert [(r.group_size, r.kept) for r in twice] == [(2, True)] * 2


def test_equal_fingerprints_are_not_enough(spark, monkeypatch):
    """Every text counts as repeated; only the texts themselves decide."""
    monkeypatch.setattr(exact_copies, "repeated_fingerprints", lambda rows, n: rows.select("fingerprint").distinct())
    rows = [(1, "a"), (2, "b"), (3, "A"), (4, None)]
    assert groups(exact_copies.group_exact(spark.createDataFrame(rows, "doc_id long, text string")).collect()) == plain(rows)


def test_documents(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert groups(exact_copies.equal_documents(spark, sf001).collect()) == plain(docs)
