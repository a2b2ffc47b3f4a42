"""Language identification by words first, character n-grams for the rest.

Every known word of a text counts with its log frequency in each language.  A
word that the model has not seen backs off to the longest character n-grams
that it knows.  The model is fitted on a bounded, documented sample of labelled
documents; every text is scored whole.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.llm.text import add_columns, bounded_sample, fold, letter_words, texts_by_label

#: Longest first: a word backs off from one length to the next.
NGRAM_LENGTHS = (4, 3, 2, 1)
#: Distinct words whose scores a task remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
UNKNOWN = "und"


class LanguageModel:
    """Log frequencies, one value per language, of words and of character n-grams."""

    def __init__(self, languages: list[str], counts: dict[str, np.ndarray], min_count: int = 3):
        self.languages = languages
        grams: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
        for word, n in counts.items():
            for length in NGRAM_LENGTHS:
                for gram in ngrams(word, length):
                    grams[gram] += n
        words = {w: n for w, n in counts.items() if n.sum() >= min_count}
        grams = {g: n for g, n in grams.items() if n.sum() >= min_count}
        total = sum(counts.values(), np.zeros(len(languages)))
        #: Rows of ``scores`` that hold a word's or an n-gram's log frequency in each language.
        self.words = {w: i for i, w in enumerate(words)}
        self.grams = {g: i for i, g in enumerate(grams, len(words))}
        n = np.array([*words.values(), *grams.values()]).reshape(len(words) + len(grams), len(languages))
        self.scores = np.log((n + 0.5) / (total + 0.5 * len(counts) + 1)).astype(np.float32)

    def rows(self, word: str) -> list[int]:
        """The row of a known word, else those of its longest known n-grams."""
        if (known := self.words.get(word)) is not None:
            return [known]
        for length in NGRAM_LENGTHS:
            if found := [i for g in ngrams(word, length) if (i := self.grams.get(g)) is not None]:
                return found
        return []

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Mean log frequencies of each word's rows; zeros for a word of unknown letters."""
        rows = [self.rows(w) for w in words]
        size = np.fromiter(map(len, rows), np.int64, len(rows))
        flat = np.fromiter(chain.from_iterable(rows), np.int64, size.sum())
        out = np.zeros((len(words), len(self.languages)), np.float32)
        some = size > 0
        if some.any():
            out[some] = np.add.reduceat(self.scores[flat], (np.cumsum(size) - size)[some]) / size[some, None]
        return out

    def scorer(self):
        """A function from texts to (language, posterior) of each; it remembers words."""
        known: dict[str, int] = {}
        table = np.zeros((0, len(self.languages)), np.float32)

        def score(texts: list[str | None]) -> tuple[list[str], list[float]]:
            nonlocal table
            codes, words, size = letter_words(texts)
            if len(known) > REMEMBERED_WORDS:
                known.clear()
                table = table[:0]
            fresh = [w for w in words if w not in known]
            known.update(zip(fresh, range(len(known), len(known) + len(fresh))))
            table = np.concatenate([table, self.word_scores(fresh)])
            own = table[np.fromiter(map(known.__getitem__, words), np.int64, len(words))]
            best, share, ends = [], [], np.cumsum(size).tolist()
            for text, n, end in zip(texts, size.tolist(), ends):
                if not n or not self.languages or not any(map(str.isalpha, text)):
                    best.append(UNKNOWN)
                    share.append(0.0)
                    continue
                total = own[codes[end - n:end]].sum(0, dtype=np.float64)
                odds = np.exp(total - total.max())
                best.append(self.languages[int(total.argmax())])
                share.append(float(odds.max() / odds.sum()))
            return best, share

        return score


def ngrams(word: str, n: int) -> list[str]:
    """All n-grams of a word with marked ends; single characters have no marks."""
    marked = f"^{word}$" if n > 1 else word
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


def fit(docs: DataFrame, *, text: str = "text", lang: str = "lang", key: str = "doc_id",
        sample_docs: int = 2000) -> LanguageModel:
    """Fit on about ``sample_docs`` of the rows with a text and a language, rare languages included.

    Words are counted by Spark; only those seen twice or more reach the
    driver.  Without such rows the model knows no language and answers ``und``.
    """
    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    rows = bounded_sample(rows.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text")),
                          "key", sample_docs, "lang")

    def count(batches):
        for label, texts in texts_by_label(batches):
            codes, words, _ = letter_words(texts)
            n = np.bincount(codes, minlength=len(words))
            rows = [{"lang": label, "word": words[i], "n": int(n[i])} for i in np.flatnonzero(n)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"lang": pa.string(), "word": pa.string(), "n": pa.int64()}))

    counted = (rows.select("lang", "text").mapInArrow(count, "lang string, word string, n long")
               .groupBy("lang", "word").agg(F.sum("n").alias("n")).where("n > 1").toPandas())
    languages = sorted(counted["lang"].unique())
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for label, word, n in counted.itertuples(index=False):
        counts[word][languages.index(label)] += n
    return LanguageModel(languages, dict(counts))


def identify(docs: DataFrame, model: LanguageModel, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the posterior of that language (0 to 1).

    A null text or one without a letter is ``und`` with score 0.  Of languages
    that tie, the first by name wins.  Columns of these names are replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    new = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return add_columns(docs, lambda: shipped.value.scorer(), new, text=text, keep=keep)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", fold("doc_id", 4) == 2)
    model = fit(docs.where(~F.col("held_out")))
    return identify(docs, model, keep=["doc_id", "held_out"])
