"""Spelling variants: words of a corpus grouped around the form that is used most.

1. Words are counted over all texts.
2. Letters are reduced to a few symbols.  Every reduced word is written with each
   possible single edit, and these forms meet the reduced vocabulary in a join.
3. What meets is compared on the words themselves: one edit apart, or not near.

The number of symbols grows slowly with the vocabulary, so that a reduced form
stands for a few words at any size; it has no influence on the result.

All tables grow with the vocabulary, and a stored vocabulary is many times larger
in memory than its files.  So every join sorts and merges both sides, and none is
sent whole to each task.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.text import lower_ascii
from tabforge.session import scratch_path

#: Letters of the Latin alphabet as used in western Europe, after A-Z became lower case.
LETTERS = "[a-zÀ-ÿ]"


class Symbols(dict):
    """Letter to one of ``n`` symbols, for ``str.translate``."""

    def __init__(self, n: int):
        super().__init__()
        self.all = [chr(97 + i) for i in range(n)]

    def __missing__(self, letter: int) -> str:
        self[letter] = self.all[(letter * 2654435761 >> 12 & 0xFFFFF) % len(self.all)]
        return self[letter]


def one_edit(word: str, symbols: list[str]) -> set[str]:
    """The word itself and all that one deleted, replaced or inserted symbol makes of it."""
    parts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({word} | {a + b[1:] for a, b in parts if b} | {a + s + b[1:] for a, b in parts if b for s in symbols}
            | {a + s + b for a, b in parts for s in symbols})


def _reduced(n_symbols: int, edits: bool):
    """Rows of word and n become rows of form, word and n: the reduced word, or all its single edits."""

    def run(batches):
        symbols = Symbols(n_symbols)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                reduced = [w.translate(symbols) for w in part.column("word").to_pylist()]
                forms = [list(one_edit(w, symbols.all)) if edits else [w] for w in reduced]
                row = pa.array([i for i, own in enumerate(forms) for _ in own], pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array([f for own in forms for f in own], pa.string()),
                                                  part.column("word").take(row), part.column("n").take(row)], names=["form", "word", "n"])

    return run


def count_words(docs: DataFrame, *, text: str = "text", letters: str = LETTERS, shortest: int = 6, least: int = 5) -> DataFrame:
    """Words (longest rows of ``letters``) of ``shortest`` letters or more, and how often they occur (``least`` times or more)."""
    words = F.regexp_extract_all(lower_ascii(F.col(f"`{text}`").cast("string")), F.lit(f"{letters}{{{shortest},}}"), F.lit(0))
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def near_words(words: DataFrame, n_symbols: int) -> DataFrame:
    """Pairs of words that one inserted, deleted or replaced letter tells apart, each in both orders:
    word, n, near and near_n."""
    forms = words.select("word", "n").mapInArrow(_reduced(n_symbols, True), "form string, word string, n long")
    vocabulary = words.select("word", "n").mapInArrow(_reduced(n_symbols, False), "form string, near string, near_n long")
    return forms.join(vocabulary.hint("merge"), "form").where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")


def group_spellings(docs: DataFrame, *, text: str = "text", letters: str = LETTERS, shortest: int = 6, least: int = 5,
                    times: int = 5) -> DataFrame:
    """Per word: form, root, n, n_near and form_n.

    ``form`` is the most frequent near word (ties: the first in code-point order) if
    it occurs at least ``times`` (more than 1) as often, else null; ``root`` is what
    the forms of forms lead to, or the word itself.  Null texts have no words; every row counts,
    repeated ones too.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "spellings")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    words = stored(count_words(docs, text=text, letters=letters, shortest=shortest, least=least), "words")
    size, most = words.agg(F.count("*"), F.max("n")).first()
    n_symbols = min(26, max(4, math.ceil(size ** (1 / max(1, shortest)))))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words, n_symbols).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= times * F.col("n")
    found = stored(words.join(near.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.word")).alias("form"),
        F.when(is_form, -F.col("best.n")).alias("form_n")), "forms")

    # A form is ``times`` as frequent as its variant, which bounds the length of a chain; each turn doubles the steps taken.
    steps = math.log(most or 1, times)
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for turn in range(math.ceil(math.log2(max(1, steps)))):
        roots = stored(roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")).hint("merge"), "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root")), f"roots-{turn}")
    return found.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
