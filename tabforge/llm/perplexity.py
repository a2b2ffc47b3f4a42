"""Language-model scores by a class-based bigram model.

Words belong to classes; a text's probability is that of each class after the
one before, times that of each word within its class.  The most frequent words are
classed by exchange clustering on bigram counts, together with groups of words
that share an ending.  Then every word that tasks hold joins the class that its own
neighbours suit best; only rarer words stay with their ending.  Counts cover every
training text.

Tasks hold as many words as occur twice, up to ``HELD_WORDS``.  All others are
counted and looked up by shuffles, so no task holds the whole vocabulary.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.llm.text import NOT_SPACE, fold, number_words, slices
from tabforge.session import scratch_path

#: Words that the clustering starts from, and groups (by the last letters) for all others.
CLASSED_WORDS, ENDINGS = 1000, 500
#: Units of the clustering: classed words, endings, and the border between texts.
BORDER = CLASSED_WORDS + ENDINGS
#: Words whose counts every task holds; rarer words meet their counts in a shuffle.
HELD_WORDS = 100_000


def ending(word: bytes) -> int:
    """The group of a word that has no class of its own."""
    return CLASSED_WORDS + zlib.crc32(word.rstrip(b".,;:!?")[-2:]) % ENDINGS


def exchange(pairs: np.ndarray, classes: int, passes: int = 6) -> np.ndarray:
    """Assign units to classes so that class bigrams tell most about each other.

    ``pairs[a, b]`` counts unit b after unit a.  Units move one at a time, most
    frequent first, to the class where the sum of n*log(n) over class bigrams,
    less that over single classes, grows most.  The last unit keeps a class of
    its own.
    """
    n = len(pairs)
    weight = pairs.sum(0) + pairs.sum(1)
    order = np.argsort(-weight[:-1], kind="stable")
    own = np.empty(n, np.int64)
    own[order] = np.arange(n - 1) % (classes - 1)
    own[-1] = classes - 1
    member = np.eye(classes)[own]
    after, before = pairs @ member, pairs.T @ member  # of each unit: classes that follow and precede it
    table = member.T @ after
    xlogx = lambda x: x * np.log(np.maximum(x, 1e-9))
    for _ in range(passes):
        moved = 0
        for u in order[weight[order] > 0]:
            old, self_pairs = own[u], pairs[u, u]
            out, into = after[u].copy(), before[u].copy()
            out[old] -= self_pairs
            into[old] -= self_pairs
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= self_pairs
            rows, columns = table.sum(1) + into, table.sum(0) + out
            gain = (xlogx(table + out) - xlogx(table)).sum(1) + (xlogx(table + into[:, None]) - xlogx(table)).sum(0)
            both = np.diag(table)
            gain += xlogx(both + out + into + self_pairs) - xlogx(both + out) - xlogx(both + into) + xlogx(both)
            gain -= xlogx(rows + out.sum() + self_pairs) - xlogx(rows) + xlogx(columns + into.sum() + self_pairs) - xlogx(columns)
            new = int(np.argmax(gain[:-1]))
            table[new] += out
            table[:, new] += into
            table[new, new] += self_pairs
            if new != old:
                own[u], moved = new, moved + 1
                for side, change in ((after, pairs[:, u]), (before, pairs[u])):
                    side[:, old] -= change
                    side[:, new] += change
        if not moved:
            break
    return own


@dataclass
class ClassModel:
    """Counts of the classed model; all logarithms are to base 10."""

    unit: dict[bytes, int]  # of words with a class of their own
    held: dict[bytes, int]  # counts of the most frequent words
    class_of: np.ndarray  # of every unit
    transition: np.ndarray  # log probability of a class after a class
    class_tokens: np.ndarray
    class_words: np.ndarray
    train_tokens: int
    train_words: int

    def base(self, count):
        return np.log10((np.asarray(count) + 1) / (self.train_tokens + self.train_words + 1))


def tokens(texts: list[str | None]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words between white space, with A-Z in lower case: numbers in order, distinct words, words of each text."""
    return number_words([t.encode().lower() if t else b"" for t in texts], NOT_SPACE)


def count_words(train: DataFrame) -> DataFrame:
    """Every distinct word of the texts with its count and the group of its ending."""

    def count(batches):
        for batch in slices(batches, "text", 32_000_000):
            codes, words, _ = tokens(batch.column("text").to_pylist())
            n = np.bincount(codes, minlength=len(words))
            words, n = words.filter(pa.array(n > 0)), n[n > 0]
            yield pa.RecordBatch.from_arrays(
                [words, pa.array(n), pa.array([ending(w) for w in words.to_pylist()], pa.int32())],
                names=["word", "n", "ending"])

    return (train.select("text").mapInArrow(count, "word binary, n long, ending int")
            .groupBy("word").agg(F.sum("n").alias("n"), F.max("ending").alias("ending")))


def top_words(words: DataFrame, most: int) -> pd.DataFrame:
    """At most ``most`` words, those above a count that so many can reach."""
    levels = words.where("n > 1").groupBy(F.least("n", F.lit(100_000)).alias("n")).count().toPandas().sort_values("n", ascending=False)
    fits = levels[levels["count"].cumsum() <= most]
    if not len(fits):
        return pd.DataFrame({"word": [], "n": []})
    found = words.where(F.col("n") >= int(fits["n"].min())).select("word", "n").toPandas()
    return found.assign(word=found["word"].map(bytes)).sort_values(["n", "word"], ascending=[False, True])


def count_pairs(train: DataFrame, unit: dict[bytes, int]) -> np.ndarray:
    """How often each unit follows each other one, borders of texts included."""
    size = BORDER + 1
    shipped = train.sparkSession.sparkContext.broadcast(unit)

    def count(batches):
        n = np.zeros(size * size, np.int32)
        for batch in slices(batches, "text"):
            units = unit_numbers(*tokens(batch.column("text").to_pylist()), shipped.value)
            n += np.bincount(units[:-1] * size + units[1:], minlength=len(n)).astype(np.int32)
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at].astype(np.int64))], names=["pair", "n"])

    found = train.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(size * size)
    pairs[found["pair"]] = found["n"]
    return pairs.reshape(size, size)


def count_class_pairs(train: DataFrame, unit: dict[bytes, int], class_of: np.ndarray, classes: int) -> np.ndarray:
    """How often each class follows each other one."""
    shipped = train.sparkSession.sparkContext.broadcast((unit, class_of))

    def count(batches):
        own, kinds = shipped.value
        n = np.zeros(classes * classes, np.int64)
        for batch in slices(batches, "text"):
            kind = kinds[unit_numbers(*tokens(batch.column("text").to_pylist()), own)]
            n += np.bincount(kind[:-1] * classes + kind[1:], minlength=len(n))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n)], names=["pair", "n"])

    found = train.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(classes * classes)
    pairs[found["pair"]] = found["n"]
    return pairs.reshape(classes, classes)


def class_by_neighbours(train: DataFrame, words: list[bytes], unit: dict[bytes, int], class_of: np.ndarray, bigrams: np.ndarray) -> np.ndarray:
    """The class of each word that the classes before and after it, over all texts, suit best."""
    classes = len(bigrams)
    shipped = train.sparkSession.sparkContext.broadcast((dict(zip(words, range(len(words)))), unit, class_of))

    def count(batches):
        number, own, kinds = shipped.value
        n = np.zeros(len(number) * 2 * classes, np.int32)  # of each word: classes before it, then after it
        for batch in slices(batches, "text"):
            codes, distinct, size = tokens(batch.column("text").to_pylist())
            kind = kinds[unit_numbers(codes, distinct, size, own)]
            asked = np.array([number.get(w, -1) for w in distinct.to_pylist()], np.int64)[codes]
            at = np.flatnonzero(asked >= 0)
            place = at + np.repeat(np.arange(len(size)), size)[at] + 1  # after a border for each text so far
            for side, neighbour in ((0, kind[place - 1]), (1, kind[place + 1])):
                cells, times = np.unique((asked[at] * 2 + side) * classes + neighbour, return_counts=True)
                n[cells] += times.astype(np.int32)
        used = np.flatnonzero(n.reshape(-1, 2 * classes).any(1))
        for some in np.array_split(used, len(used) // 10_000 + 1):
            counts = [row.tobytes() for row in n.reshape(-1, 2 * classes)[some]]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts, pa.binary())], names=["word", "counts"])

    # How much more often classes meet than by chance: rows are the classes before, then those after.
    share = (bigrams + 0.5) / (bigrams + 0.5).sum()
    more = np.log(share / share.sum(1, keepdims=True) / share.sum(0))
    suits = np.concatenate([more, more.T])[:, :-1]  # no word joins the border's class

    def choose(batches):
        total = {}
        for batch in batches:
            for word, counts in zip(batch.column("word").to_pylist(), batch.column("counts").to_pylist()):
                counts = np.frombuffer(counts, np.int32)
                total[word] = total[word] + counts if word in total else counts
        if total:
            kind = (np.stack([*total.values()]) @ suits).argmax(1)
            yield pa.RecordBatch.from_arrays([pa.array([*total], pa.int64()), pa.array(kind)], names=["word", "kind"])

    found = (train.select("text").mapInArrow(count, "word long, counts binary").repartition("word")
             .mapInArrow(choose, "word long, kind long").toPandas())
    out = np.zeros(len(words), np.int64)
    out[found["word"]] = found["kind"]
    return out


def unit_numbers(codes: np.ndarray, words: pa.Array, size: np.ndarray, unit: dict[bytes, int]) -> np.ndarray:
    """Units of all words in order, with a border before the first text and after each."""
    own = np.array([unit[w] if w in unit else ending(w) for w in words.to_pylist()], np.int64)
    return np.r_[BORDER, np.insert(own[codes], np.cumsum(size), BORDER)]


def fit(train: DataFrame, *, classes: int = 48) -> tuple[ClassModel, DataFrame]:
    """The model, and the table of rarer words with their counts (word, n).

    Word counts are written once to the shared folder and read from there.
    """
    spark = train.sparkSession
    path = scratch_path(spark, "word-counts")
    count_words(train).write.parquet(path)
    words = spark.read.parquet(path)
    held = top_words(words, HELD_WORDS)
    unit = {w: i for i, w in enumerate(held["word"][:CLASSED_WORDS])}
    pairs = count_pairs(train, unit)
    class_of = exchange(pairs, classes)
    member = np.eye(classes)[class_of]
    bigrams = member.T @ pairs @ member
    if others := list(held["word"][CLASSED_WORDS:]):
        own = class_by_neighbours(train, others, unit, class_of, bigrams)
        unit |= {w: BORDER + 1 + i for i, w in enumerate(others)}
        class_of = np.r_[class_of, own]
        bigrams = count_class_pairs(train, unit, class_of, classes)
    # Interpolated with the single classes, so that no class is impossible.
    single = (bigrams.sum(0) + 1) / (bigrams.sum() + classes)
    transition = (bigrams + 5 * single) / (bigrams.sum(1, keepdims=True) + 5)
    totals = words.groupBy("ending").agg(F.count("*").alias("words"), F.sum("n").alias("n")).toPandas()
    number, distinct = np.zeros(len(class_of)), np.zeros(len(class_of))
    number[totals["ending"]], distinct[totals["ending"]] = totals["n"], totals["words"]
    for word, n in zip(held["word"], held["n"]):
        number[ending(word)] -= n
        distinct[ending(word)] -= 1
        number[unit[word]], distinct[unit[word]] = n, 1
    texts = pairs[BORDER].sum()  # one end each
    number[BORDER], distinct[BORDER] = texts, min(texts, 1)
    model = ClassModel(unit, dict(zip(held["word"], held["n"])), class_of, np.log10(transition), np.bincount(class_of, number, classes),
                       np.bincount(class_of, distinct, classes), int(number.sum()), int(distinct.sum()))
    least = int(held["n"].min()) if len(held) else None
    return model, words.select("word", "n") if least is None else words.where(F.col("n") < least).select("word", "n")


def score(docs: DataFrame, model: ClassModel, rare: DataFrame, *, text: str = "text", key: str = "doc_id",
          keep: list[str] | None = None) -> DataFrame:
    """Score every whole text: one row per row of ``docs``, keyed by ``key`` (unique) and ``keep``.

    Adds n_tokens (words and the end), n_known, train_tokens, base_score,
    score (log10 probability) and perplexity.  A null or empty text is its end.
    """
    keep = [c for c in (keep or []) if c != key]
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(F.col(key).alias("key"), *[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)],
                         F.col(text).cast("string").alias("text"))
    kept = source.drop("text")
    carried = 1 + len(keep)
    out = T.StructType([*kept.schema.fields, T.StructField("word", T.BinaryType()), T.StructField("uses", T.LongType()),
                        *[T.StructField(c, T.LongType()) for c in ("tokens", "known")],
                        *[T.StructField(c, T.DoubleType()) for c in ("base", "logp")]])

    def run(batches):
        m = shipped.value
        emit = np.log10(m.class_tokens + m.class_words + 1)
        whole = np.log10(m.train_tokens + m.train_words + 1)
        ends = int(m.class_tokens[-1])
        for batch in slices(batches, "text"):
            codes, words, n = tokens(batch.column("text").to_pylist())
            kind = m.class_of[unit_numbers(codes, words, n, m.unit)]
            counts = np.array([m.held.get(w, 0) for w in words.to_pylist()], np.int64)[codes]
            with_ends = np.insert(counts, np.cumsum(n), ends)
            start = np.cumsum(n + 1) - n - 1
            value = np.add.reduceat(np.log10(with_ends + 1.0), start)
            steps = np.add.reduceat(m.transition[kind[:-1], kind[1:]] - emit[kind[1:]], start)
            known = np.add.reduceat((with_ends > 0).astype(np.int64), start)
            rows = len(n)
            # Words of other counts, each once per text, follow after one row per text.  No word
            # holds a space, so the texts' own rows meet no count and spread over the partitions.
            other = np.flatnonzero(counts == 0)
            found, uses = np.unique(np.repeat(np.arange(rows), n)[other] * len(words) + codes[other], return_counts=True)
            at = np.r_[np.arange(rows), found // max(1, len(words))]
            fill = lambda x: pa.array(np.r_[x, np.zeros(len(found), x.dtype)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(i).take(pa.array(at)) for i in range(carried)]
                + [pa.concat_arrays([pa.array([b" %d" % i for i in range(rows)], pa.binary()),
                                     words.take(pa.array(found % max(1, len(words))))]),
                   pa.array(np.r_[np.zeros(rows, np.int64), uses]), fill(n + 1), fill(known),
                   fill(value - (n + 1) * whole), fill(value + steps)], names=out.names)

    parts = source.mapInArrow(run, out).join(rare.withColumnRenamed("n", "count"), "word", "left")
    more = F.col("uses") * F.log10(F.coalesce("count", F.lit(0)) + 1)
    sums = parts.groupBy(*kept.columns).agg(
        F.sum("tokens").alias("n_tokens"), F.sum(F.col("known") + F.when(F.col("count") > 0, F.col("uses")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + more).alias("base_score"), F.sum(F.col("logp") + more).alias("score"))
    return sums.select(
        F.col("key").alias(key), *[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)], "n_tokens", "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))


def document_perplexity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of every document; a seventh of them is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", (fold("doc_id", 7) == 2).alias("held_out"))
    model, rare = fit(docs.where(~F.col("held_out")))
    return score(docs, model, rare, keep=["held_out"])
