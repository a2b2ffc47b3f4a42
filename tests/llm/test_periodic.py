"""Periodic runs against a search of every period."""

import random
import re

import numpy as np

from tabforge.llm import periodic


def plain(words, shortest=12):
    """For each period, the longest stretches that keep it, unless a smaller period does too."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        for i in range(n - period + 1):
            if i == n - period or words[i] != words[i + period]:
                if i - start >= period and i + period - start >= shortest:
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for s, length, p in runs for i in range(s + p, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_all_short_texts():
    for size in range(2, 13):
        for code in range(2 ** size):
            words = [code >> i & 1 for i in range(size)]
            assert periodic.find_runs(np.array(words), 2) == plain(words, 2), words


def test_random_texts():
    rng = random.Random(3)
    for turn in range(600):
        words = [rng.randrange(rng.choice((1, 2, 3, 50))) for _ in range(rng.randrange(1, 40))]
        for _ in range(rng.randrange(4)):
            at, size = rng.randrange(len(words)), rng.randrange(1, 25)
            words[at:at] = words[at:at + size] * rng.randrange(1, 6)
        shortest = rng.choice((1, 4, 12, 13))
        assert periodic.find_runs(np.array(words), shortest) == plain(words, shortest), words


def test_odd_rows(spark):
    phrase = "this line is said again "
    texts = [None, "", " \n", "one", phrase * 2, phrase * 3, "start " + phrase * 5 + "of the end", "a " * 30_000, "a b " * 9_000 + "c " * 20,
             "x y z " * 4 + "x y q " * 4, "É é " * 12, "no run here at all " + " ".join(map(str, range(50))), phrase * 3,
             " ".join(f"{i} a phrase of six words here" for i in range(2_000))]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    got = {r.doc_id: r for r in periodic.collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        want = [(0, 30_000, 1)] if i == 7 else [(0, 18_000, 2), (18_000, 20, 1)] if i == 8 else [] if i == 13 else plain(words)
        assert [tuple(r) for r in got[i].runs] == want, i
        assert got[i].collapsed == collapsed(words, want)
    assert periodic.collapse_runs(docs.limit(0)).count() == 0
