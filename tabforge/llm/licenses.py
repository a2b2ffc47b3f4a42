"""License texts and notices in documents.

Templates are whole license texts, file headers and short notices.  They are
fingerprinted by winnowing (of the hashes in every window of shingles, the least
is kept) and held in an inverted index.  A text that shares fingerprints with a
template is a candidate at that place; a banded alignment of the two word
sequences then gives the covered share of the template and the span in the text.
In headers and notices, the words that tell one license from another must agree.
SPDX lines are read as they stand.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.llm.text import LETTER, add_columns, number_words

#: Notices and file headers by which a text states its license, and opening clauses that stand without the rest.
#: A name is that of the license, with the form of the template in brackets.
STATED = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "MIT (opening)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                     "associated documentation files",
    "BSD (opening)": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met",
    "Apache-2.0 (header)": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                           "compliance with the License. You may obtain a copy of the License at "
                           "http://www.apache.org/licenses/LICENSE-2.0",
    "MPL-2.0 (header)": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                        "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
    "BSD (header)": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
    "MIT (header)": "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file",
}
GNU = {"GPL": ("General", "1 2 3"), "LGPL": ("Lesser General", "2 2.1 3"), "AGPL": ("Affero General", "3")}
CREATIVE_COMMONS = {"BY": "attribution", "BY-SA": "attribution sharealike", "BY-NC": "attribution noncommercial",
                    "BY-ND": "attribution noderivatives", "BY-NC-SA": "attribution noncommercial sharealike",
                    "BY-NC-ND": "attribution noncommercial noderivatives"}
#: What notices call a license after the word "under".
CALLED = {
    "Apache": ["apache license"], "Apache-2.0": ["apache license version 2.0", "apache license 2.0", "apache license v2.0", "apache 2.0"],
    "MIT": ["mit license"], "ISC": ["isc license"], "Zlib": ["zlib license"], "Unlicense": ["unlicense"], "BSD": ["bsd license"],
    "BSD-2-Clause": ["2-clause bsd license", "bsd 2-clause license", "simplified bsd license"],
    "BSD-3-Clause": ["3-clause bsd license", "bsd 3-clause license", "new bsd license", "modified bsd license"],
    "LGPL-2.0": ["gnu library general public license version 2"], "MPL": ["mozilla public license"],
    "BSL-1.0": ["boost software license", "boost software license version 1.0"], "Artistic": ["artistic license"],
    "Artistic-2.0": ["artistic license 2.0"], "EPL": ["eclipse public license"], "CC0-1.0": ["cc0", "cc0 1.0"],
    "GFDL": ["gnu free documentation license"],
} | {f"{n}-{v}": [f"{name} version {v}", f"{name} {v}", f"{name} v{v}", f"{n.lower()} {v}"]
     for n, name, versions in (("MPL", "mozilla public license", "1.1 2.0"), ("EPL", "eclipse public license", "1.0 2.0"),
                               ("GFDL", "gnu free documentation license", "1.1 1.2 1.3")) for v in versions.split()}


def _templates() -> dict[str, str]:
    out, called = dict(STATED), {k: list(v) for k, v in CALLED.items()}
    for short, (kind, versions) in GNU.items():
        name, abbreviated = f"gnu {kind.lower()} public license", short.lower()
        called[short] = [name, abbreviated]
        for v in versions.split():
            license = f"{short}-{v if '.' in v else v + '.0'}"
            called.setdefault(license, []).extend(
                f"{x} {form}{v}" for x in (name, abbreviated) for form in ("version ", "v", ""))
            called[license].append(f"{abbreviated}v{v}")
            out[f"{license} (version first)"] = f"under version {v} of the {name}"
            for what in ("program", "library"):
                start = (f"This {what} is free software: you can redistribute it and/or modify it under the terms of the "
                         f"GNU {kind} Public License")
                out[f"{license} (header of a {what})"] = (f"{start} as published by the Free Software Foundation, either version "
                                                          f"{v} of the License, or (at your option) any later version")
                out[f"{license} (header of a {what}, one version)"] = (f"{start} version {v} as published by the Free Software "
                                                                       "Foundation")
    for short, name in CREATIVE_COMMONS.items():
        called[f"CC-{short}"] = [f"cc {short.lower()}", f"creative commons {name} license"]
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            called[f"CC-{short}-{v}"] = [f"cc {short.lower()} {v}", f"creative commons {name} {v} license"]
    for license, names in called.items():
        for name in names:
            out[f"{license} (under {name})"], out[f"{license} (under the {name})"] = f"under {name}", f"under the {name}"
    for file in files(__package__).joinpath("license_texts").iterdir():
        out[f"{file.name.removesuffix('.txt')} (text)"] = file.read_text(encoding="utf-8")
    return out


TEMPLATES = _templates()
WORD = LETTER | ((np.arange(256) >= 48) & (np.arange(256) <= 57))
SHINGLE, WINNOW = 2, 2  # words of a shingle, and shingles of a window that keeps one
BAND = 8  # words by which a match may drift from the diagonal
#: Templates of so many words are found by longer shingles, and may have other text of up to GAP words inside.
LONG, LONG_SHINGLE, GAP = 18, 4, 200
#: Up to so many words, a template is a notice or header: its words that name a license or version must agree with the text.
STATED_WORDS = 90
NAMING = ("affero apache artistic attribution boost bsd cc cc0 documentation eclipse general gpl agpl lgpl isc lesser library mit "
          "mozilla mpl epl gfdl nc nd noncommercial noderivatives noderivs sa sharealike unlicense zlib "
          "gplv1 gplv2 gplv3 lgplv2 lgplv3 agplv3").split()
VERSIONS = [f"{v}{n}" for v in ("", "v") for n in range(10)]
SPDX = re.compile(rb"spdx-license-identifier:[ \t]*([(]*[a-z0-9][\w.+:-]*(?:[ \t)]+(?:and|or|with)[ \t(]+[a-z0-9][\w.+:-]*)*)", re.I)


def winnow(codes: np.ndarray) -> np.ndarray:
    """Places of the kept shingle hashes: the least of every window, the rightmost of equals."""
    if len(codes) <= WINNOW:
        return np.arange(len(codes))[-1:] if not len(codes) else np.array([len(codes) - 1 - int(np.argmin(codes[::-1]))])
    windows = np.lib.stride_tricks.sliding_window_view(codes, WINNOW)[:, ::-1]
    return np.unique(np.arange(len(windows)) + WINNOW - 1 - windows.argmin(1))


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        out = (out ^ (out >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(out)]
    return out


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code of every word (letters and digits, in lower case) and the words of each text."""
    codes, words, size = number_words([t.encode().lower() for t in texts], WORD)
    same = {b"licence": b"license", b"licenced": b"licensed"}
    return np.array([xxhash.xxh3_64_intdigest(same.get(w, w)) for w in words.to_pylist()], np.uint64)[codes], size


NAMING_CODES = frozenset(xxhash.xxh3_64_intdigest(w) for w in NAMING)
TELLING_CODES = NAMING_CODES | {xxhash.xxh3_64_intdigest(w) for w in VERSIONS}


def telling(words: np.ndarray) -> list[int]:
    """The words that tell one license from another, in order."""
    return [w for w in words.tolist() if w in TELLING_CODES]


def align(template: np.ndarray, text: np.ndarray, offset: int) -> tuple[int, int, int]:
    """Longest common subsequence of a template and a text near one diagonal.

    ``offset`` is the text's word that meets the template's first one.  Only
    pairs within ``BAND`` words of that diagonal are compared.  Returns the
    matched words and the first and last matched word of the text.
    """
    width = 2 * BAND + 1
    best = [(0, -1, -1)] * (width + 1)  # matched words, minus the first and last text word: for each drift
    for i, word in enumerate(template.tolist()):
        row = [(0, -1, -1)] * (width + 1)
        for d in range(width):
            j = offset + i + d - BAND
            options = [best[d + 1], row[d - 1] if d else (0, -1, -1)]
            if 0 <= j < len(text) and text[j] == word:
                n, first, _ = best[d]
                options.append((n + 1, first if n else j, j))
            row[d] = max(options, key=lambda x: (x[0], x[1]))
        best = row
    return max(best, key=lambda x: x[0])


def align_long(template: np.ndarray, text: np.ndarray, anchors: list[tuple[int, int]]) -> tuple[int, int, int]:
    """As ``align``, from shared shingles (word of the text, word of the template) in order; only what lies between is aligned."""
    at, place = anchors[0]
    lead = max(0, at - place - BAND)
    n, first, _ = align(template[:place], text[lead:at], at - lead - place) if place and at else (0, -1, -1)
    first, done, seen, last = lead + first if n else at, place, at, at
    for at, place in anchors:
        if place < done or at < seen:
            if at - place != seen - done:
                continue
        elif place > done and at > seen:
            n += align(template[done:place], text[seen:at], 0)[0]
        n += place + LONG_SHINGLE - max(done, place)
        done, seen = place + LONG_SHINGLE, at + LONG_SHINGLE
    last = seen - 1
    rest = template[done:]
    if len(rest):
        more, _, end = align(rest, text[seen:seen + len(rest) + BAND], 0)
        n, last = n + more, seen + end if more else last
    return n, first, last


@dataclass
class TemplateIndex:
    """Templates as word codes, and where each kept fingerprint stands in them: for short templates, and for long ones."""

    names: list[str]
    words: list[np.ndarray]
    telling: list[list[int]]
    short: dict[int, list[tuple[int, int]]]
    long: dict[int, list[tuple[int, int]]]

    @classmethod
    def of(cls, templates: dict[str, str]) -> "TemplateIndex":
        names, short, long = sorted(templates), defaultdict(list), defaultdict(list)
        flat, size = hashed_words([templates[n] for n in names])
        words = np.split(flat, np.cumsum(size)[:-1]) if names else []
        for t, own in enumerate(words):
            if len(own) >= LONG:
                codes = shingles(own, LONG_SHINGLE)
                once = set(np.flatnonzero(np.isin(codes, [c for c, n in zip(*np.unique(codes, return_counts=True)) if n == 1])).tolist())
                for at in winnow(codes).tolist():
                    if at in once:
                        long[int(codes[at])].append((t, at))
                continue
            codes = shingles(own)
            # The words that name the license must be there: shingles with one of them are enough, and rare in other texts.
            named = [i for i in range(len(codes)) if not NAMING_CODES.isdisjoint(own[i:i + SHINGLE].tolist())]
            for at in named or winnow(codes).tolist():
                short[int(codes[at])].append((t, at))
        return cls(names, words, [telling(w) for w in words], dict(short), dict(long))

    def agrees(self, template: int, span: np.ndarray) -> bool:
        """Whether the text names the same license and version, where the template is a notice or header."""
        return len(self.words[template]) > STATED_WORDS or telling(span) == self.telling[template]


def _hits(prints: dict[int, list[tuple[int, int]]], known: np.ndarray, codes: np.ndarray, ends: np.ndarray):
    """(text, template, word of the batch, word of the template) for every shingle of the batch that is a fingerprint."""
    # Every shingle is looked up: a template's kept fingerprints are found wherever they stand.
    hit = np.flatnonzero(known[np.minimum(np.searchsorted(known, codes), len(known) - 1)] == codes) if len(known) else []
    for at, doc in zip(hit, np.searchsorted(ends, hit, side="right")) if len(hit) else ():
        for template, place in prints[int(codes[at])]:
            yield int(doc), template, int(at), place


def spdx_lines(text: str) -> list[tuple[str, int, int]]:
    """Licenses named by the SPDX lines of a text, each with its first word and the one after its last."""
    if "spdx-license-identifier" not in text.lower():
        return []
    raw, out = text.encode(), []
    word = re.compile(rb"[A-Za-z0-9\x80-\xff]+")
    for line in SPDX.finditer(raw):
        exception = False
        for part in re.finditer(rb"[\w.+:-]+", line[1]):
            if part[0].lower() in (b"and", b"or", b"with"):
                exception = part[0].lower() == b"with"
            elif not exception:
                start = len(word.findall(raw[:line.start(1) + part.start()]))
                out.append((part[0].decode().rstrip(".:-"), start, start + len(word.findall(part[0]))))
    return out


def find(docs: DataFrame, templates: dict[str, str] = TEMPLATES, *, text: str = "text", keep: list[str] | None = None,
         least_coverage: float = 0.8) -> DataFrame:
    """Add ``licenses``: an array of (name, coverage, start, end), by start.

    Coverage is the share of the template's words found in order; start and end
    are word numbers in the text, the end exclusive.  Of matches that overlap,
    the one with most matched words, less those of the template that are
    missing, stays.  SPDX lines count whenever there are templates; their
    licenses are named as written.  A null or empty text has none.  Templates
    of fewer than two words are never found.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(TemplateIndex.of(templates))
    match = T.StructType([T.StructField("name", T.StringType()), T.StructField("coverage", T.DoubleType()),
                          T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])

    def start():
        index = shipped.value
        short, long = (np.array(sorted(prints), np.uint64) for prints in (index.short, index.long))

        def apply(texts):
            words, size = hashed_words([t or "" for t in texts])
            ends = np.cumsum(size)
            starts, found = (ends - size).tolist(), defaultdict(list)

            def add(doc, template, n, first, last):
                own = index.words[template]
                if n >= least_coverage * len(own) and index.agrees(template, words[starts[doc] + first:starts[doc] + last + 1]):
                    found[doc].append((len(own) - 2 * n, first, last + 1, index.names[template], n / len(own)))

            places = defaultdict(set)
            for doc, template, at, place in _hits(index.short, short, shingles(words), ends):
                places[doc, template].add(at - starts[doc] - place)
            for (doc, template), offsets in places.items():
                own, tried = words[starts[doc]:ends[doc]], -10 * BAND
                for offset in sorted(offsets):
                    if offset - tried <= BAND // 2:
                        continue  # the band around an earlier place covers this one
                    near = own[max(0, offset - BAND):max(0, offset + len(index.words[template]) + BAND)].tolist()
                    if set(index.telling[template]) <= set(near):
                        tried = offset
                        add(doc, template, *align(index.words[template], own, offset))

            chains = defaultdict(list)
            for doc, template, at, place in _hits(index.long, long, shingles(words, LONG_SHINGLE), ends):
                if at + LONG_SHINGLE > ends[doc]:
                    continue  # goes on in the next text
                own, at = chains[doc, template], at - starts[doc]
                if not own or place <= own[-1][-1][1] or at - own[-1][-1][0] > GAP:
                    own.append([])  # another copy begins
                own[-1].append((at, place))
            for (doc, template), copies in chains.items():
                for anchors in copies:
                    if 4 * LONG_SHINGLE * len(anchors) >= len(index.words[template]):
                        add(doc, template, *align_long(index.words[template], words[starts[doc]:ends[doc]], anchors))

            if index.names:
                for doc, t in enumerate(texts):
                    found[doc].extend((-1000, first, end, name, 1.0) for name, first, end in spdx_lines(t or ""))
            out = [[] for _ in texts]
            for doc, own in found.items():
                for _, first, end, name, share in sorted(own):
                    if all(end <= m["start"] or m["end"] <= first for m in out[doc]):
                        out[doc].append({"name": name, "coverage": share, "start": first, "end": end})
                out[doc].sort(key=lambda m: m["start"])
            return [out]

        return apply

    return add_columns(docs, start, T.StructType([T.StructField("licenses", T.ArrayType(match))]), text=text, keep=keep)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices of every document."""
    return find(spark.read.parquet(f"{sf_dir}/documents.parquet"), keep=["doc_id"]).withColumn(
        "n_licenses", F.size("licenses").cast("long"))
