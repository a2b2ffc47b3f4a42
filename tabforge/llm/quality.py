"""Quality rules: plain counts, and distance of a text's make-up from its language.

A text's histograms of character classes and of common words are compared with
those of each language in the corpus by Jensen-Shannon distance.  Texts too
short for a stable histogram are not judged by it.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.llm.text import NOT_SPACE, add_columns, number_words, texts_by_label

SPACES = b" \t\n\x0b\f\r"
SYMBOLS = b"#*$%&|<>"
#: Words of a window in which a repeat counts.
WINDOW = 8
CLASSES = ("lower", "upper", "digit", "space", "sentence mark", "other mark", "beyond ASCII")


def _class_of_byte() -> np.ndarray:
    """The class of each UTF-8 byte; bytes after the first of a character have none (the last number)."""
    kind = np.full(256, 5)
    for i, chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", SPACES,
                               b".,;:!?'\"()-")):
        kind[list(chars)] = i
    kind[0xC0:], kind[0x80:0xC0] = 6, 7
    return kind


CLASS_OF_BYTE = _class_of_byte()


@dataclass
class LanguageReference:
    """Histograms of one or more languages: character classes, and common words with all others last."""

    words: list[bytes]
    classes: np.ndarray
    common: np.ndarray


def class_histograms(texts: list[bytes]) -> np.ndarray:
    """Characters of each class (columns) in each text (rows)."""
    doc = np.repeat(np.arange(len(texts)) * 8, np.fromiter(map(len, texts), np.int64, len(texts)))
    kind = CLASS_OF_BYTE[np.frombuffer(b"".join(texts), np.uint8)]
    return np.bincount(doc + kind, minlength=len(texts) * 8).reshape(-1, 8)[:, :7].astype(float)


def hashed(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code of every word of all texts in order (the same within a process), and each text's number of words."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    return np.fromiter(map(hash, chain.from_iterable(words)), np.int64, size.sum()), size


def word_histograms(codes: np.ndarray, size: np.ndarray, common: list[bytes]) -> np.ndarray:
    """Uses of each common word (columns; the last holds all other words) in each text."""
    width = len(common) + 1
    own = np.array([*map(hash, common), 0], np.int64)
    order = np.argsort(own[:-1])
    at = order[np.minimum(np.searchsorted(own[order], codes), width - 2)] if common else np.zeros(len(codes), int)
    at = np.where(own[at] == codes, at, width - 1) if common else at
    return np.bincount(at + np.repeat(np.arange(len(size)) * width, size),
                       minlength=len(size) * width).reshape(-1, width).astype(float)


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance (0 to 1) of each row of histograms ``p`` from the histogram ``q``; an empty row has 1."""
    with np.errstate(divide="ignore", invalid="ignore"):
        p = p / p.sum(1, keepdims=True)
        q = q / q.sum()
        middle = (p + q) / 2
        part = lambda x: np.nansum(np.where(x > 0, x * np.log2(x / middle), 0), axis=1)
        return np.where(np.isnan(p[:, 0]), 1.0, np.sqrt(np.clip((part(p) + part(np.broadcast_to(q, p.shape))) / 2, 0, 1)))


def repeated_words(codes: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Words of each text inside a window of ``WINDOW`` words that its text holds twice or more."""
    n = len(codes)
    if n <= WINDOW:
        return np.zeros(len(size), np.int64)
    code = codes.view(np.uint64)
    doc = np.repeat(np.arange(len(size), dtype=np.uint64), size)
    last = n - WINDOW + 1
    window = doc[:last] * np.uint64(0x9E3779B97F4A7C15)
    for k in range(WINDOW):
        window = window * np.uint64(0xD6E8FEB86659FD93) + (code[k:last + k] ^ (code[k:last + k] >> np.uint64(29)))
    at = np.flatnonzero(doc[:last] == doc[WINDOW - 1:])
    order = at[np.argsort(window[at], kind="stable")]
    same = window[order[1:]] == window[order[:-1]]
    again = order[np.r_[same, False] | np.r_[False, same]]
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + WINDOW, -1)
    covered = np.r_[0, np.cumsum(np.cumsum(edge)[:n] > 0)]
    ends = np.cumsum(size)
    return covered[ends] - covered[ends - size]


def common_words_of(rows: DataFrame, most: int) -> dict[str, list[bytes]]:
    """The ``most`` frequent words of each language, counted over every text (columns lang and text)."""

    def count(batches):
        for label, texts in texts_by_label(batches):
            codes, words, _ = number_words([t.encode() for t in texts], NOT_SPACE)
            n = np.bincount(codes, minlength=len(words))
            words, n = words.filter(pa.array(n > 0)), n[n > 0]
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(n), pa.string()), words, pa.array(n, pa.int64())],
                                             names=["lang", "word", "n"])

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = (rows.select("lang", "text").mapInArrow(count, "lang string, word binary, n long")
           .groupBy("lang", "word").agg(F.sum("n").alias("n")).withColumn("place", place).where(F.col("place") <= most))
    return {label: [bytes(w) for w in own.sort_values("place")["word"]] for label, own in top.toPandas().groupby("lang")}


def learn_references(docs: DataFrame, *, text: str = "text", lang: str = "lang",
                     common_words: int = 40) -> dict[str, LanguageReference]:
    """Histograms of each language over all texts that name one; a language without a word has none."""
    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    chosen = common_words_of(rows, common_words)

    def total(batches):
        sums: dict[str, np.ndarray] = {}
        for label, texts in texts_by_label(batches):
            raw = [t.encode() for t in texts]
            words = hashed([r.split() for r in raw])
            new = np.r_[class_histograms(raw).sum(0), word_histograms(*words, chosen.get(label, [])).sum(0)]
            sums[label] = sums.get(label, 0) + new
        found = [{"lang": a, "place": i, "n": float(n)} for a, x in sums.items() for i, n in enumerate(x)]
        yield pa.RecordBatch.from_pylist(found, pa.schema({"lang": pa.string(), "place": pa.int32(), "n": pa.float64()}))

    sums = (rows.select("lang", "text").mapInArrow(total, "lang string, place int, n double")
            .groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas())
    out = {}
    for label, own in sums[sums["lang"].isin(list(chosen))].groupby("lang"):
        n = own.sort_values("place")["n"].to_numpy()
        out[label] = LanguageReference(chosen[label], n[:len(CLASSES)], n[len(CLASSES):])
    return out


def judge(docs: DataFrame, references: dict[str, LanguageReference], *, text: str = "text",
          keep: list[str] | None = None, min_words: int = 20, max_repeat_percent: int = 30,
          judged_words: int = 100, max_class_distance: float = 0.3, max_word_distance: float = 0.35) -> DataFrame:
    """Add the counts, distances and verdict of the quality rules.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated windows.  ``kept`` is false for
    those, and for texts of ``judged_words`` or more that are further than a
    limit from every language.  A null text has no words and fails.  References
    without a word are left out, since no text would be far from them.
    """
    shipped = docs.sparkSession.sparkContext.broadcast({label: ref for label, ref in references.items() if ref.words})
    longs = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    new = T.StructType([*[T.StructField(c, T.LongType()) for c in longs], T.StructField("base_failed", T.BooleanType()),
                        T.StructField("kept", T.BooleanType()), T.StructField("class_distance", T.DoubleType()),
                        T.StructField("word_distance", T.DoubleType())])

    def apply(texts: list[str | None]) -> list:
        texts = [t or "" for t in texts]
        raw = [t.encode() for t in texts]
        codes, n_words = hashed([r.split() for r in raw])
        chars = [len(t) - len(r) + len(r.translate(None, SPACES)) for t, r in zip(texts, raw)]
        symbols = [len(r) - len(r.translate(None, SYMBOLS)) for r in raw]
        lines = [[x for x in r.split(b"\n") if x.strip()] for r in raw]
        copies = [len(x) - len(set(x)) for x in lines]
        repeats = repeated_words(codes, n_words)
        failed = (n_words < min_words) | (100 * repeats > max_repeat_percent * n_words)
        classes = class_histograms(raw)
        common = sorted({w for ref in shipped.value.values() for w in ref.words})
        uses = word_histograms(codes, n_words, common)
        by_class, by_word = np.ones(len(raw)), np.ones(len(raw))
        for ref in shipped.value.values():
            by_class = np.minimum(by_class, jensen_shannon(classes, ref.classes))
            own = uses[:, np.searchsorted(common, ref.words)]
            by_word = np.minimum(by_word, jensen_shannon(np.c_[own, n_words - own.sum(1)], ref.common))
        far = (by_class > max_class_distance) | (by_word > max_word_distance) if shipped.value else np.zeros(len(raw), bool)
        kept = ~failed & ~(far & (n_words >= judged_words))
        return [n_words, chars, symbols, copies, repeats, failed, kept, by_class, by_word]

    return add_columns(docs, lambda: apply, new, text=text, keep=keep)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return judge(docs, learn_references(docs), keep=["doc_id"])
