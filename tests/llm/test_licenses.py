"""License notices: planted notices, edits, and odd rows."""

import re

import numpy as np

from tabforge.llm import licenses


def found(rows):
    return {r.doc_id: [(m.name, m.start, m.end) for m in r.licenses] for r in rows}


def test_every_template_is_found_and_alignment_allows_edits(spark):
    mit = licenses.TEMPLATES["MIT (text)"]
    texts = [None, "", "Licensed", "x " * 100000 + "Licensed under the Apache License, version 2.0!",
             mit.replace("free of charge", "free of any charge").upper(), mit.replace("obtaining a copy", "") + " é " + mit,
             "Under the license of the driver", *(f"a b {t}. c" for t in licenses.TEMPLATES.values())]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, licenses int")
    got = found(licenses.find(docs).collect())
    assert [got[i] for i in (0, 1, 2, 6)] == [[]] * 4
    assert got[3] == [("Apache-2.0", 100000, 100008)]
    assert [m[0] for m in got[4]] == ["MIT (text)"] and [m[0] for m in got[5]] == ["MIT (text)"] * 2
    for i, (name, t) in enumerate(licenses.TEMPLATES.items(), 7):
        assert got[i] == [(name, 2, 2 + len(re.findall(r"\w+", t)))]
    assert set(map(str, found(licenses.find(docs, {}).collect()).values())) == {"[]"}
    assert licenses.find(docs.limit(0)).count() == 0


def test_whole_texts_headers_and_spdx_lines(spark):
    gpl, mit, bsd = (licenses.TEMPLATES[f"{n} (text)"] for n in ("GPL-2.0", "MIT", "BSD-2-Clause"))
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
              "License as published by the Free Software Foundation; either version 2 of the License, or any later version.")
    cases = [
        (mit, ["MIT"]), (bsd, ["BSD-2-Clause"]), (header, ["GPL-2.0"]), (mit[:160], ["MIT"]),
        (gpl[:9000] + " page 3 of an invented book with a long line at its foot " + gpl[9000:], ["GPL-2.0"]),
        ("// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note OR MIT)", ["GPL-2.0-only", "MIT"]),
        ("This work is licensed under the GNU General Public License, version 2", ["GPL-2.0"]),
        ("This work is licensed under the GNU Lesser General Public License, version 3", ["LGPL-3.0"]),
        ("Licensed under CC BY-SA 4.0", ["CC-BY-SA-4.0"]), ("Released under the BSD License", ["BSD"]),
        ("This work is licensed under the Common Public License, version 3", []),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    got = found(licenses.find(docs).collect())
    assert [[m[0].split(" (")[0] for m in got[i]] for i in range(len(cases))] == [names for _, names in cases]


def test_winnowing_keeps_one_of_every_window():
    codes = np.random.default_rng(2).integers(0, 50, 300).astype(np.uint64)
    kept = set(licenses.winnow(codes).tolist())
    assert all(kept & set(range(i, i + licenses.WINNOW)) for i in range(len(codes) - licenses.WINNOW + 1))


def test_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    notices = {n: t for n, t in licenses.TEMPLATES.items() if "text" not in n}
    got = found(licenses.document_licenses(spark, sf001).collect())
    assert {i: sorted(m[0] for m in own) for i, own in got.items()} == {
        i: sorted(n for n, notice in notices.items() for _ in range((t or "").count(notice))) for i, t in texts.items()}
