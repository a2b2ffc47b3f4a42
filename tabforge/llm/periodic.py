"""Periodic runs of words (a passage said again and again), by maximal pairs.

The suffixes of a text, in order, form a tree: a node is a passage and holds the
places where it occurs, each with the word to its left.  Nodes join from the
longest passage to the shortest.  Two places that meet in a node and differ in the
word to the left are a maximal pair: the passage can be extended on neither side.
If they lie no further apart than the passage is long, the stretch from the first
place to the end of the second is a run, as it stands.  Only neighbouring places of
a node can have a run's smallest period, so each place looks at two others.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tabforge.llm.text import NOT_SPACE, add_columns, number_words

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Places of a text in the order of what follows them, by doubling the length compared."""
    rank, n, step = np.unique(words, return_inverse=True)[1].astype(np.int64), len(words), 1
    while True:
        code = rank * (n + 1)
        code[:max(0, n - step)] += rank[step:] + 1
        order = np.argsort(code, kind="stable")
        rank[order] = np.cumsum(np.r_[0, np.diff(code[order]) != 0])[:n]
        step *= 2
        if step >= n or rank[order[-1]] == n - 1:
            return order


def shared_lengths(words: np.ndarray, order: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``order`` that share ``least`` words or more with the one before, and how many they share."""
    n = len(words)
    padded = np.r_[words, np.arange(-1, -least - 1, -1)]
    same = np.ones(n - 1, bool)
    for k in range(least):
        same &= padded[order[1:] + k] == padded[order[:-1] + k]
    at = np.flatnonzero(same) + 1
    text_order = np.argsort(order[at])
    text, shared, length, last = padded.tolist(), np.zeros(len(at), np.int64), 0, -2
    for i, a, b in zip(text_order.tolist(), order[at][text_order].tolist(), order[at - 1][text_order].tolist()):
        length = max(length - 1, least) if a == last + 1 else least
        end = n - max(a, b)
        while length < end and text[a + length] == text[b + length]:
            length += 1
        shared[i], last = length, a
    return at, shared


def find_runs(words: np.ndarray, shortest: int = 12) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of ``shortest`` words or more, by start and period.

    A run is at least two periods long, and no neighbouring word continues it.
    """
    if len(words) < 2:
        return []
    order = suffix_order(words)
    at, shared = shared_lengths(words, order, max(1, -(-shortest // 2)))
    left, found = [-1, *words.tolist()], {}

    def join(places: list[int], others: list[int], length: int) -> list[int]:
        if len(places) < len(others):
            places, others = others, places
        for p in others:
            i = bisect_left(places, p)
            for q in places[max(0, i - 1):i + 1]:
                period = abs(p - q)
                if period <= length and period + length >= shortest and left[p] != left[q]:
                    run = min(p, q), period + length
                    found[run] = min(period, found.get(run, period))
        if len(others) < 16:
            for p in others:
                insort(places, p)
        else:
            places += others
            places.sort()
        return places

    # Each entry of ``open_nodes``: the words that it shares with the entry below, and its places.
    open_nodes, last = [], -1
    for i, length in [*zip(at.tolist(), shared.tolist()), (len(words) + 1, 0)]:
        floor = length if i == last + 1 else 0
        while len(open_nodes) > 1 and open_nodes[-1][0] > floor:
            own = open_nodes.pop()
            open_nodes[-1] = open_nodes[-1][0], join(open_nodes[-1][1], own[1], own[0])
        if not floor and length:
            open_nodes = [(0, [int(order[i - 1])])]
        if length:
            open_nodes.append((length, [int(order[i])]))
        last = i
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def _with_repeats(codes: np.ndarray, size: np.ndarray, least: int) -> np.ndarray:
    """Texts in which some ``least`` words occur twice in the same order (or, very rarely, seem to)."""
    n = len(codes) - least + 1
    if n < 2:
        return np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(size)), size)
    code = owner[:n].astype(np.uint64)
    for k in range(least):
        code = (code ^ (code >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + n].astype(np.uint64)
    inside = np.flatnonzero(owner[:n] == owner[least - 1:])
    order = inside[np.argsort(code[inside])]
    return np.unique(owner[order[1:][code[order[1:]] == code[order[:-1]]]])


def collapse_runs(docs: DataFrame, *, text: str = "text", shortest: int = 12, keep: list[str] | None = None) -> DataFrame:
    """Add ``runs`` (start, length, period in words) and ``collapsed``: the text with each run cut to its first period.

    Words are what white space (ASCII) separates; one space joins those that stay.
    A null or empty text has no runs and an empty collapsed text.  Equal rows get
    equal results, and input columns of these names are replaced.
    """

    def apply(texts):
        texts = [t.encode() if t else b"" for t in texts]
        codes, _, size = number_words(texts, NOT_SPACE)
        ends = np.cumsum(size)
        runs = [[]] * len(texts)
        for i in _with_repeats(codes, size, max(1, -(-shortest // 2))).tolist():
            runs[i] = find_runs(codes[ends[i] - size[i]:ends[i]], shortest)
        collapsed = []
        for own, content, n in zip(runs, texts, size):
            words = content.split()
            if own:
                drop = np.zeros(n + 1, np.int64)
                for start, length, period in own:
                    drop[start + period] += 1
                    drop[start + length] -= 1
                words = compress(words, (np.cumsum(drop) == 0).tolist())
            collapsed.append(b" ".join(words))
        offsets = np.cumsum([0, *map(len, runs)]).astype(np.int32)
        flat = np.array([r for own in runs for r in own], np.int64).reshape(-1, 3)
        structs = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], names=RUN.names)
        return [pa.ListArray.from_arrays(offsets, structs), pa.array(collapsed, pa.binary()).cast(pa.string())]

    new = T.StructType([T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
    return add_columns(docs, lambda: apply, new, text=text, keep=keep)
