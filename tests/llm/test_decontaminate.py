"""Benchmark passages against a brute-force search."""

import hashlib
import re

import pytest

from tabforge.llm import decontaminate

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    windows = {}
    for i, text in items:
        w = words_of(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(i))
    sizes, out = {len(w) for w in windows}, {}
    for i, text in docs:
        w, hit, found = words_of(text), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if own := windows.get(tuple(w[k:k + n])):
                    hit.update(range(k, k + n))
                    found |= own
        out[i] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    return out


def values(rows):
    return {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows}


ITEM = "the quick brown fox jumps over the lazy dog and then it sleeps"
DOCS = [None, "", " . ", "x " + ITEM.upper() + "!", ITEM[:40], "a a a a a a a a a a a a", "Élan vital", "élan vital",
        ("word " * 300 + ITEM + ". ") * 30, "short one", "a short one here", ITEM, ITEM]
ITEMS = [(1, ITEM), (2, "a a a a a a a a a a"), (3, "Élan vital"), (4, None), (5, ""), (10, "short one"), (11, ITEM), (None, "x")]


@pytest.mark.parametrize("held", [1000, 0])
def test_odd_rows_with_windows_held_or_shuffled(spark, held):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(DOCS)], "doc_id long, text string, items string")
    items = spark.createDataFrame([(i, t, 1) for i, t in ITEMS if i], "item_id long, text string, window int")
    want = plain(enumerate(DOCS), [x for x in ITEMS if x[0]])
    got = {r.doc_id: (r.n_hit, len(r["items"])) for r in decontaminate.contamination(docs, items, held_windows=held).collect()}
    assert got == {i: (w[1], w[2]) for i, w in want.items() if w[4]}
    kept = decontaminate.remove_contaminated(docs, items, held_windows=held)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if not w[4]}
    assert decontaminate.contamination(docs, items.limit(0), held_windows=held).count() == 0


def test_documents(spark, sf001):
    docs, items = [[tuple(r) for r in spark.read.parquet(f"{sf001}/{t}.parquet").select(k, "text").collect()]
                   for t, k in (("documents", "doc_id"), ("benchmark", "item_id"))]
    got = values(decontaminate.document_contamination(spark, sf001).collect())
    assert got == plain(docs, items) and any(x[4] for x in got.values())
