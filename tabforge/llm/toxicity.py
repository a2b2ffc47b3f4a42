"""Toxicity scores by a small bidirectional recurrent network with attention.

The network reads windows of words.  A word's input joins an embedding of the
word with embeddings of its leading character n-grams, so new forms of a known
stem are recognised.  It is trained in numpy on a bounded sample of labelled
documents; scoring covers every window of every text, in Spark tasks.
"""

from __future__ import annotations

import zlib
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.llm.text import add_columns, bounded_sample, fold, letter_words

WINDOW, STEP = 32, 24  # words of a window, and from one start to the next: neighbours share a quarter
BUCKETS = 1 << 15  # rows of the embedding table, shared by words and character n-grams
EMBED, HIDDEN = 8, 8
#: Distinct words whose inputs a task remembers before it starts afresh.
REMEMBERED_WORDS = 300_000


def features(word: str) -> list[int]:
    """Embedding rows of a word: the word itself and its first 3, 4 and 5 characters."""
    parts = (word, "3" + word[:3], "4" + word[:4], "5" + word[:5])
    return [1 + zlib.crc32(p.encode()) % (BUCKETS - 1) for p in parts]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def windows_of(size: int) -> list[int]:
    """Starts of the windows of a text of ``size`` words: they overlap and cover every word."""
    return [0] if size <= WINDOW else [*range(0, size - WINDOW, STEP), size - WINDOW]


class ToxicityNet:
    """Embeddings, one gated recurrent layer each way, attention pooling and a logistic output.

    Inputs are windows of word numbers (0: no word).  ``parameters`` maps names
    to arrays; index 0 and 1 of the recurrent arrays are the two directions.
    """

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[-2]), shape).astype(np.float32)
        self.parameters = {
            "embed": rng.normal(0, 0.1, (BUCKETS, EMBED)).astype(np.float32), "input": draw(2, EMBED, 3 * HIDDEN),
            "gate_bias": np.zeros((2, 3 * HIDDEN), np.float32), "recur": draw(2, HIDDEN, 3 * HIDDEN),
            "attend": draw(2 * HIDDEN, 1), "out": draw(2 * HIDDEN, 1), "out_bias": np.full(1, -1.0, np.float32)}

    def word_inputs(self, rows: np.ndarray) -> np.ndarray:
        """Gate inputs of words (both directions) from their embedding rows."""
        p = self.parameters
        x = p["embed"][rows].sum(-2)
        return np.stack([x @ p["input"][d] + p["gate_bias"][d] for d in (0, 1)])

    def states(self, gates: np.ndarray, there: np.ndarray, direction: int, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, window, hidden); gaps leave the state as it was."""
        recur, h = self.parameters["recur"][direction], np.zeros((gates.shape[1], HIDDEN), np.float32)
        out = np.empty((gates.shape[0], gates.shape[1], HIDDEN), np.float32)
        for t in range(len(gates)) if direction == 0 else range(len(gates) - 1, -1, -1):
            inner = h @ recur
            zr = sigmoid(gates[t, :, :2 * HIDDEN] + inner[:, :2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            new = np.tanh(gates[t, :, 2 * HIDDEN:] + r * inner[:, 2 * HIDDEN:])
            z = z * there[t]
            if keep is not None:
                keep.append((t, h, z, r, zr[:, :HIDDEN], new, inner[:, 2 * HIDDEN:]))
            h = h + z * (new - h)
            out[t] = h
        return out

    def pool(self, states: np.ndarray, there: np.ndarray):
        """Attention weights, pooled state and logit of each window."""
        p = self.parameters
        score = (states @ p["attend"])[..., 0] - 1e4 * (1 - there[..., 0])
        weight = np.exp(score - score.max(0))
        weight /= weight.sum(0)
        pooled = (weight[..., None] * states).sum(0)
        return weight, pooled, (pooled @ p["out"])[:, 0] + p["out_bias"][0]

    def logits(self, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Logits of windows (window, time) of word numbers, given every word's gate inputs."""
        out = np.empty(len(windows), np.float32)
        for i in range(0, len(windows), 2048):
            at = windows[i:i + 2048].T
            there = (at > 0).astype(np.float32)[..., None]
            both = np.concatenate([self.states(inputs[d][at], there, d) for d in (0, 1)], axis=-1)
            out[i:i + 2048] = self.pool(both, there)[2]
        return out

    def gradients(self, rows: np.ndarray, windows: np.ndarray, label: np.ndarray) -> tuple[dict, float]:
        """Gradients of the mean log loss over windows, by backpropagation through time."""
        p, at = self.parameters, windows.T
        there = (at > 0).astype(np.float32)[..., None]
        inputs, steps = self.word_inputs(rows), ([], [])
        both = np.concatenate([self.states(inputs[d][at], there, d, steps[d]) for d in (0, 1)], axis=-1)
        weight, pooled, logit = self.pool(both, there)
        chance = sigmoid(logit)
        d_logit = ((chance - label) / len(label)).astype(np.float32)
        g = {k: np.zeros_like(v) for k, v in p.items()}
        g["out"], g["out_bias"] = pooled.T @ d_logit[:, None], d_logit.sum(keepdims=True)
        d_pooled = d_logit[:, None] * p["out"].T
        d_score = weight * ((both - pooled) * d_pooled).sum(-1)
        g["attend"] = np.einsum("tbh,tb->h", both, d_score)[:, None]
        d_both = weight[..., None] * d_pooled + d_score[..., None] * p["attend"].T
        x, d_x = p["embed"][rows].sum(-2), np.zeros((len(rows), EMBED), np.float32)
        for d in (0, 1):
            d_h, d_inputs = np.zeros((len(label), HIDDEN), np.float32), np.zeros_like(inputs[d])
            for t, before, z, r, gate, new, inner in reversed(steps[d]):
                d_h = d_h + d_both[t, :, d * HIDDEN:(d + 1) * HIDDEN]
                d_new = d_h * z * (1 - new ** 2)
                d_z = d_h * (new - before) * there[t] * gate * (1 - gate)
                d_r = d_new * inner * r * (1 - r)
                d_inner = np.concatenate([d_z, d_r, d_new * r], 1)
                g["recur"][d] += before.T @ d_inner
                np.add.at(d_inputs, at[t], np.concatenate([d_z, d_r, d_new], 1))
                d_h = d_h * (1 - z) + d_inner @ p["recur"][d].T
            g["input"][d], g["gate_bias"][d] = x.T @ d_inputs, d_inputs.sum(0)
            d_x += d_inputs @ p["input"][d].T
        np.add.at(g["embed"], rows, d_x[:, None])
        return g, float(-np.mean(np.log(np.where(label == 1, chance, 1 - chance) + 1e-7)))

    def train(self, texts: list[str], labels: list[int], epochs: int = 8, batch: int = 64, rate: float = 0.01,
              seed: int = 7) -> "ToxicityNet":
        """Adam over batches of texts.  A text's label belongs to its most suspicious window,
        so each step learns from the window that scores highest at that time."""
        rng = np.random.default_rng(seed)
        codes, words, size = letter_words(texts)
        rows = np.array([[0] * 4, *map(features, words)])
        windows, owner = cut(codes + 1, size)
        labels = np.asarray(labels, np.float32)
        first, second = ({k: np.zeros_like(v) for k, v in self.parameters.items()} for _ in range(2))
        step = 0
        for _ in range(epochs):
            logit = self.logits(self.word_inputs(rows), windows)
            order = np.lexsort((-logit, owner))
            top = order[np.r_[True, np.diff(owner[order]) > 0]]
            others = np.setdiff1d(order, top)
            clean = others[labels[owner[others]] == 0]  # every window of a clean text is clean
            picked = rng.permutation(np.r_[top, rng.permutation(clean)[:len(top)]])
            for i in range(0, len(picked), batch):
                own = picked[i:i + batch]
                used, at = np.unique(windows[own], return_inverse=True)
                used, at = (used, at) if used[0] == 0 else (np.r_[0, used], at + 1)
                g, _ = self.gradients(rows[used], at.reshape(-1, WINDOW), labels[owner[own]])
                step += 1
                for k, v in self.parameters.items():
                    first[k] += 0.1 * (g[k] - first[k])
                    second[k] += 0.01 * (g[k] ** 2 - second[k])
                    v -= rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)
        return self

    def scorer(self):
        """A function from texts to the chance of their most suspicious window; it remembers words."""
        known: dict[str, int] = {}
        inputs = self.word_inputs(np.zeros((1, 4), np.int64))

        def score(texts: list[str | None]) -> np.ndarray:
            nonlocal inputs
            codes, words, size = letter_words(texts)
            if len(known) > REMEMBERED_WORDS:
                known.clear()
                inputs = inputs[:, :1]
            fresh = [w for w in words if w not in known]
            known.update(zip(fresh, range(len(known) + 1, len(known) + len(fresh) + 1)))
            if fresh:
                inputs = np.concatenate([inputs, self.word_inputs(np.array([*map(features, fresh)]))], axis=1)
            windows, owner = cut(np.fromiter(map(known.__getitem__, words), np.int64, len(words))[codes], size)
            best = np.full(len(texts), -np.inf, np.float32)
            np.maximum.at(best, owner, self.logits(inputs, windows))
            return sigmoid(best.astype(np.float64))

        return score


def cut(flat: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, padded with 0, and the text that each belongs to.

    ``flat`` holds the word numbers of all texts in order, ``size`` how many each has.
    """
    starts = [windows_of(n) for n in size.tolist()]
    owner = np.repeat(np.arange(len(size)), [*map(len, starts)])
    start = np.fromiter(chain.from_iterable(starts), np.int64, len(owner))
    inside = start[:, None] + np.arange(WINDOW)
    at = np.minimum(inside + (np.cumsum(size) - size)[owner, None], len(flat))
    return np.where(inside < size[owner, None], np.r_[flat, 0][at], 0), owner


def examples(docs: DataFrame, labels: DataFrame, *, text: str = "text", key: str = "doc_id", label: str = "toxic",
             sample_docs: int = 3000, max_chars: int = 4000) -> DataFrame:
    """About ``sample_docs`` labelled texts to learn from, rare labels included: key, text and label.

    Short texts say more exactly what their label means: longer ones than
    ``max_chars`` are used only where a label has no others, and then a passage of
    that length from a random place.  The sample is chosen from keys and labels, so
    that only its own texts leave the scan.
    """
    size = F.char_length(text)
    start = F.when(size > max_chars, F.pmod(F.xxhash64(key), size - max_chars)).otherwise(0).cast("int") + 1
    texts = docs.where(size > 0).select(F.col(key).alias("key"), F.substring(F.col(text), start, F.lit(max_chars)).alias("text"), (size > max_chars).alias("long"))
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).alias("label"))
    rows = texts.select("key", "long").join(known, "key")
    short = [r[0] for r in rows.where("not long").select("label").distinct().collect()]
    usable = ~F.col("long") | ~F.col("label").isin(short)
    chosen = bounded_sample(rows.where(usable), "key", sample_docs, "label").select("key", "label").distinct()
    chosen = known.join(F.broadcast(chosen), ["key", "label"], "left_semi")
    return texts.join(F.broadcast(chosen), "key").where(usable).select("key", "text", "label")


def fit(docs: DataFrame, labels: DataFrame, **options) -> ToxicityNet | None:
    """Train on the ``examples``, which take the same options.  Scoring has no limit on length.
    Without labelled rows there is no model."""
    found = examples(docs, labels, **options).orderBy("key").toPandas()
    return ToxicityNet().train(found["text"].tolist(), found["label"].tolist()) if len(found) else None


def rate(docs: DataFrame, net: ToxicityNet | None, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, that of the most suspicious window) and ``predicted`` (1 from 0.5).

    A null or empty text scores as an empty window; without a model all score 0.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(net)
    new = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])

    def start():
        score = shipped.value.scorer() if shipped.value else lambda texts: np.zeros(len(texts))

        def apply(texts):
            found = score(texts)
            return [found, (found >= 0.5).astype(np.int32)]

        return apply

    return add_columns(docs, start, new, text=text, keep=keep)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", fold("doc_id", 5) == 0)
    net = fit(docs.where(~F.col("held_out")), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return rate(docs, net, keep=["doc_id", "held_out"])
