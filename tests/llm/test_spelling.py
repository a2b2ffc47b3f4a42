"""Spelling groups against a comparison of all words."""

import random
import re
from collections import Counter

import pytest

from tabforge.llm import spelling


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def plain(texts, shortest=6, least=5, times=5):
    words = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in words.items() if len(w) >= shortest and n >= least}
    deletions = {}
    for w in words:
        for form in {w, *(w[:i] + w[i + 1:] for i in range(len(w)))}:
            deletions.setdefault(form, set()).add(w)
    form, out = {}, {}
    for w, n in words.items():
        others = {v for i in range(-1, len(w)) for v in deletions.get(w if i < 0 else w[:i] + w[i + 1:], ()) if near(w, v)}
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= times * n else None
        out[w] = n, len(others)
    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n, k, words.get(form[w])) for w, (n, k) in out.items()}


def groups(rows):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


@pytest.mark.parametrize("symbols", [2, 4, 26])
def test_edits(symbols):
    letters = spelling.Symbols(symbols)
    rng = random.Random(symbols)
    for _ in range(300):
        a = "".join(rng.choice("abcdéz") for _ in range(rng.randrange(1, 9)))
        at, how = rng.randrange(len(a)), rng.randrange(3)
        b = a[:at] + rng.choice("abcxÿ") * (how > 0) + a[at + (how < 2):]
        assert b.translate(letters) in spelling.one_edit(a.translate(letters), letters.all)


def test_odd_rows(spark):
    # Made-up words: chains of variants, ties, and letters beyond ASCII.
    words = {"mountain": 700, "mountan": 130, "mountn": 9, "moutan": 20, "fountain": 700, "Mountaine": 5, "garçons": 60, "garcons": 12, "garçonss": 5,
             "silver": 30, "silvar": 6, "silvor": 6, "sliver": 30, "rarely": 4, "short": 99, "déjà÷vu": 5, "aaaaaa": 40, "aaaaaaa": 8, "aaaaaaaa": 5}
    texts = [None, "", "12 34", *(f"{w}. " * n for w, n in words.items()), "x" * 100_000 + " " + "y" * 6]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, word string").repartition(4)
    want = plain(texts)
    assert want["mountn"][:2] == ("mountan", "mountain")
    assert groups(spelling.group_spellings(docs).collect()) == want
    assert spelling.group_spellings(docs.limit(0)).count() == 0


def test_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert groups(spelling.group_spellings(docs, least=2, times=2).collect()) == plain([r.text for r in docs.collect()], least=2, times=2)


def test_vocabulary_is_never_sent_whole(spark, capsys):
    words = spark.createDataFrame([("mountain", 700), ("mountan", 9)], "word string, n long")
    spelling.near_words(words, 4).explain()
    spelling.group_spellings(words.selectExpr("explode(array_repeat(word, int(n))) AS text")).explain()
    assert "Broadcast" not in capsys.readouterr().out
