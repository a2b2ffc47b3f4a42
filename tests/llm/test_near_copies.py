"""Near copies against a brute-force comparison of all pairs."""

import random
import re

from tabforge.llm import near_copies


def plain(docs, words, percent):
    sets = {}
    for i, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    where, group = {}, {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, s in sets.items():
        for x in s:
            where.setdefault(x, []).append(i)
    for i, s in sets.items():
        shared = {}
        for x in s:
            for j in where[x]:
                if j < i:
                    shared[j] = shared.get(j, 0) + 1
        for j, n in shared.items():
            if 100 * n >= percent * (len(s) + len(sets[j]) - n):
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return {i: (len(s), top(i)) for i, s in sets.items()}


def groups(rows):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


def test_odd_rows(spark):
    rng = random.Random(4)
    base = [f"w{rng.randrange(5000)}" for _ in range(400)]
    edited = [" ".join(w if rng.random() > 0.006 else "edit" for w in base) for _ in range(300)]
    texts = [None, "", " \n", "One", "one", "one two", "One  two", "É", "é", "x y z", "a " * 9000, "a " * 9001,
             " ".join(base), " ".join(base) * 50, *edited, "lone text of its own"]
    docs = spark.createDataFrame([(i * 3 - 9, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, component_id int").repartition(5)
    want = plain([(i * 3 - 9, t) for i, t in enumerate(texts)], 3, 85)
    assert groups(near_copies.group_copies(docs, words=3, percent=85).collect()) == want
    assert near_copies.drop_copies(docs, words=3, percent=85).count() == len({g for _, g in want.values()})
    assert near_copies.group_copies(docs.limit(0)).count() == 0


def test_low_estimates_are_confirmed(spark):
    """Pairs at 85 percent whose signatures agree in 32 of 48 values only."""
    docs = []
    for seed in (3859, 4070, 4245):
        rng = random.Random(seed)
        words = [f"w{rng.randrange(5000)}" for _ in range(300)]
        edited = ["edit" if i % 40 == 10 else w for i, w in enumerate(words)]
        docs += [(len(docs), " ".join(words)), (len(docs) + 1, " ".join(edited))]
    got = groups(near_copies.group_copies(spark.createDataFrame(docs, "doc_id long, text string"), words=3, percent=85).collect())
    assert got == plain(docs, 3, 85) and [got[i][1] for i in range(6)] == [0, 0, 2, 2, 4, 4]


def test_crowded_region(spark):
    """More similar texts than are compared at a time, most of them just below the limit."""
    rng = random.Random(5)
    base, edits = [f"w{i}" for i in range(60)], []
    for _ in range(near_copies.REGION + 100):
        words = list(base)
        for at in rng.sample(range(60), rng.choice((1, 2, 2, 3))):
            words[at] = f"edit{rng.randrange(3)}"
        edits.append(" ".join(words))
    docs = list(enumerate(edits))
    got = near_copies.group_copies(spark.createDataFrame(docs, "doc_id long, text string"), words=3, percent=85)
    assert groups(got.collect()) == plain(docs, 3, 85)


def test_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 400), (7, 7)], "a long, b long")
    got = {r.key: r.component for r in near_copies.components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 201)}, 500: 400}


def test_documents(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert groups(near_copies.document_copies(spark, sf001).collect()) == plain(docs, 3, 85)
