"""Data-parallel training of small feed-forward networks.

MLlib's perceptron has sigmoid hidden layers and full-batch solvers; the
networks here need ReLU layers, dropout, mini-batches and adaptive optimisers
(Adam, RMSprop).  Training runs as one Spark job per epoch:

1. the current weights of every model are broadcast;
2. each partition runs mini-batch steps over its own rows, for every model
   whose rows it holds (models differ by fold or by setting, so many
   cross-validation fits share one pass over the data);
3. each partition emits, per model, its row count and its weights and optimiser
   moments times that count as one array; the arrays are summed element-wise in two levels
   (buckets of partitions, then models), so no task merges more than a
   bounded number of vectors and only one weight vector per model reaches the
   driver, never rows (parameter averaging).

Scoring is an Arrow-batched ``mapInPandas`` over the broadcast weights.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors run the closures below; ship this module's code with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class NetSpec:
    """Layer sizes from inputs to outputs, output kind ("softmax", "sigmoid"
    or "linear"), dropout on hidden layers, optimiser, epochs, batch size and
    optional decoupled weight decay."""

    layers: tuple[int, ...]
    output: str = "softmax"
    dropout: float = 0.0
    optimizer: str = "adam"
    epochs: int = 10
    batch_size: int = 32
    learning_rate: float = 0.001
    seed: int = 1
    weight_decay: float = 0.0


def init_weights(spec: NetSpec) -> np.ndarray:
    """He-initialised weights, flattened layer by layer (W then b)."""
    rng = np.random.default_rng(spec.seed)
    parts = []
    for a, b in zip(spec.layers[:-1], spec.layers[1:]):
        parts.append(rng.normal(0.0, np.sqrt(2.0 / a), size=(a, b)).ravel())
        parts.append(np.zeros(b))
    return np.concatenate(parts)


def _unflatten(w: np.ndarray, layers):
    """Weights and biases per layer, of one network or of several (a row each)."""
    out, i = [], 0
    for a, b in zip(layers[:-1], layers[1:]):
        W = w[..., i:i + a * b].reshape(*w.shape[:-1], a, b)
        i += a * b
        out.append((W, w[..., None, i:i + b]))
        i += b
    return out


def forward(w: np.ndarray, spec: NetSpec, x: np.ndarray, rng=None):
    """Outputs (probabilities or values) and the cached activations."""
    params = _unflatten(w, spec.layers)
    acts, masks, h = [x], [], x
    for k, (W, b) in enumerate(params):
        z = h @ W + b
        if k < len(params) - 1:
            h = np.maximum(z, 0.0)
            if rng is not None and spec.dropout > 0:
                m = (rng.random(h.shape) >= spec.dropout) / (1.0 - spec.dropout)
                h = h * m
                masks.append(m)
            else:
                masks.append(None)
            acts.append(h)
        else:
            h = z
    if spec.output == "softmax":
        e = np.exp(h - h.max(axis=-1, keepdims=True))
        out = e / e.sum(axis=-1, keepdims=True)
    elif spec.output == "sigmoid":
        out = 1.0 / (1.0 + np.exp(-np.clip(h, -50, 50)))
    else:
        out = h
    return out, acts, masks, params


def gradient(w: np.ndarray, spec: NetSpec, x: np.ndarray, y: np.ndarray, rng) -> np.ndarray:
    """Gradient of the mean loss (cross-entropy, or squared error for linear), for one network or for
    several at once, each with rows of its own."""
    out, acts, masks, params = forward(w, spec, x, rng)
    n = x.shape[-2]
    if spec.output == "softmax":
        delta = (out - (y.astype(int)[..., None] == np.arange(out.shape[-1]))) / n
    elif spec.output == "sigmoid":
        delta = (out - y[..., None]) / n
    else:
        delta = 2.0 * (out - y[..., None]) / n
    grads = []
    for k in range(len(params) - 1, -1, -1):
        W, _ = params[k]
        grads.append((acts[k].swapaxes(-1, -2) @ delta, delta.sum(axis=-2)))
        if k > 0:
            delta = (delta @ W.swapaxes(-1, -2)) * (acts[k] > 0)
            if masks[k - 1] is not None:
                delta = delta * masks[k - 1]
    flat = []
    for gW, gb in reversed(grads):
        flat += [gW.reshape(*gb.shape[:-1], -1), gb]
    return np.concatenate(flat, axis=-1)


def _step(spec: NetSpec, w: np.ndarray, m: np.ndarray, v: np.ndarray, g: np.ndarray, t: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights and the optimiser's two moments after step ``t`` with gradient ``g``."""
    lr = spec.learning_rate
    if spec.weight_decay:
        w = w - lr * spec.weight_decay * w  # decoupled weight decay
    if spec.optimizer == "adam":
        m = 0.9 * m + 0.1 * g
        v = 0.999 * v + 0.001 * g * g
        return w - lr * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-7), m, v
    if spec.optimizer == "rmsprop":
        v = 0.9 * v + 0.1 * g * g
        return w - lr * g / (np.sqrt(v) + 1e-7), m, v
    return w - lr * g, m, v


def local_epochs(states: Sequence[np.ndarray], spec: NetSpec, x: np.ndarray, y: np.ndarray, rows: Sequence[np.ndarray],
                 seeds: Sequence[int], epoch: int = 0) -> np.ndarray:
    """One pass of shuffled mini-batches over local rows, for networks that differ in seed and rows only.

    ``states`` hold the weights and the optimiser's two moments, which go on from epoch to
    epoch; ``rows`` the places of each network's rows.  Small networks take their steps
    together, which costs little more than a step of one.  Dropout needs a call per network.
    """
    size, rngs = spec.batch_size, [np.random.default_rng(seed) for seed in seeds]
    order = [own[rng.permutation(len(own))] for own, rng in zip(rows, rngs)]
    first = np.array([[1.0 + epoch * -(-len(own) // size)] for own in rows])
    w, m, v = np.split(np.stack(states), 3, axis=1)
    shared = min(map(len, rows)) // size
    batches = np.stack([own[:shared * size].reshape(shared, size) for own in order], 1)
    for s, at in enumerate(batches):
        w, m, v = _step(spec, w, m, v, gradient(w, spec, x[at], y[at], rngs[0]), first + s)
    out = np.concatenate([w, m, v], 1)
    for i, own in enumerate(order):  # the last, shorter batch, and what a network has more than others
        w, m, v = np.split(out[i], 3)
        for s in range(shared, -(-len(own) // size)):
            at = own[s * size:(s + 1) * size]
            w, m, v = _step(spec, w, m, v, gradient(w, spec, x[at], y[at], rngs[i]), first[i] + s)
        out[i] = np.concatenate([w, m, v])
    return out


AVG_SCHEMA = T.StructType([
    T.StructField("model", T.IntegerType()), T.StructField("bucket", T.IntegerType()),
    T.StructField("n", T.LongType()), T.StructField("wsum", T.ArrayType(T.DoubleType())),
    T.StructField("loss_sum", T.DoubleType()), T.StructField("loss_n", T.LongType())])
# Partition results are summed in two levels: first within buckets of
# partitions, then per model, so no task merges more than about this many
# weight vectors.
TREE_FANOUT = 32


def _sum_arrays(col: str) -> Column:
    """Element-wise sum of the arrays in a group (a bounded number per group)."""
    return F.aggregate(F.collect_list(col), F.array().cast("array<double>"),
                       lambda acc, x: F.when(F.size(acc) == 0, x)
                       .otherwise(F.zip_with(acc, x, lambda a, b: a + b)))


def mean_loss(w: np.ndarray, spec: NetSpec, x: np.ndarray, y: np.ndarray) -> float:
    """Mean cross-entropy (or squared error) of the weights on rows."""
    out, _, _, _ = forward(w, spec, x)
    if spec.output == "softmax":
        p = out[np.arange(len(y)), y.astype(int)]
        return float(-np.log(np.clip(p, 1e-15, 1.0)).mean())
    if spec.output == "sigmoid":
        p = np.clip(out[:, 0], 1e-15, 1 - 1e-15)
        return float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean())
    return float(((out[:, 0] - y) ** 2).mean())


@dataclass
class MultiNetTrainer:
    """Trains several networks in one pass per epoch.

    ``models`` maps a model id to (spec, train-row predicate column) or
    (spec, train predicate, validation predicate).  With a validation
    predicate, each epoch's job also measures the validation loss of the
    weights it starts from; ``history`` keeps the losses and the weights with
    the lowest one are kept (the best epoch is restored).  The input frame
    holds a ``features`` array column, a ``label`` column and any columns the
    predicates use.
    """

    models: dict
    weights: dict[int, np.ndarray] = field(default_factory=dict)
    history: dict[int, list[float]] = field(default_factory=dict)

    def fit(self, df: DataFrame, rows_per_partition: int = 50_000) -> "MultiNetTrainer":
        """Each partition holds up to ``rows_per_partition`` rows, so a
        partition's local epoch takes many mini-batch steps before the
        weights are averaged; small inputs train in one partition."""
        spark = df.sparkSession
        ids = sorted(self.models)
        flags = [F.coalesce(self.models[i][1], F.lit(False)).alias(f"_m{i}") for i in ids]
        vals = [F.coalesce(self.models[i][2], F.lit(False)).alias(f"_v{i}") for i in ids if len(self.models[i]) > 2]
        with_val = {i for i in ids if len(self.models[i]) > 2}
        staged = df.select(F.col("features"), F.col("label").cast("double").alias("label"), *flags, *vals).cache()
        n_parts = max(1, -(-staged.count() // rows_per_partition))
        data = staged.repartition(n_parts).cache()
        data.count()
        staged.unpersist()
        states = {i: np.concatenate([w, np.zeros(2 * len(w))])
                  for i, w in ((i, init_weights(self.models[i][0])) for i in ids)}
        self.history = {i: [] for i in with_val}
        best = {i: (float("inf"), None) for i in with_val}
        specs = {i: self.models[i][0] for i in ids}
        epochs = max(s.epochs for s in specs.values())
        for epoch in range(epochs + (1 if with_val else 0)):
            active = [i for i in ids if epoch < specs[i].epochs]
            scoring = [i for i in with_val if epoch <= specs[i].epochs]
            bc = spark.sparkContext.broadcast({i: states[i] for i in set(active) | set(scoring)})

            def train(batches, active=active, scoring=scoring, bc=bc, epoch=epoch):
                from pyspark import TaskContext
                pid = TaskContext.get().partitionId()
                frames = list(batches)
                if not frames:
                    return
                pdf = pd.concat(frames, ignore_index=True)
                x_all = np.stack(pdf["features"].to_numpy()) if len(pdf) else np.zeros((0, 0))
                y_all = pdf["label"].to_numpy(dtype=float)
                out, alike, trained = [], {}, {}
                rows = {i: np.flatnonzero(pdf[f"_m{i}"].to_numpy(dtype=bool)) for i in active}
                for i in active:
                    if len(rows[i]):  # networks that differ in seed, rows and epochs only learn together
                        alike.setdefault(i if specs[i].dropout else replace(specs[i], seed=0, epochs=0), []).append(i)
                for own in alike.values():
                    seeds = [specs[i].seed * 1_000_003 + epoch * 7919 + pid for i in own]
                    trained |= zip(own, local_epochs([bc.value[i] for i in own], specs[own[0]], x_all, y_all, [rows[i] for i in own], seeds, epoch))
                for i in sorted(set(active) | set(scoring)):
                    loss_sum, loss_n, wsum, n = None, 0, None, 0
                    if i in scoring:
                        sel = pdf[f"_v{i}"].to_numpy(dtype=bool)
                        loss_n = int(sel.sum())
                        if loss_n:
                            loss_sum = mean_loss(np.split(bc.value[i], 3)[0], specs[i], x_all[sel], y_all[sel]) * loss_n
                    if i in trained:
                        n = len(rows[i])
                        wsum = (trained[i] * n).tolist()
                    if n or loss_n:
                        out.append((i, pid % TREE_FANOUT, n, wsum, loss_sum, loss_n))
                if out:
                    yield pd.DataFrame(out, columns=[f.name for f in AVG_SCHEMA.fields])

            parts = data.mapInPandas(train, AVG_SCHEMA)
            level1 = parts.groupBy("model", "bucket").agg(
                F.sum("n").alias("n"), _sum_arrays("wsum").alias("wsum"),
                F.sum("loss_sum").alias("loss_sum"), F.sum("loss_n").alias("loss_n"))
            totals = level1.groupBy("model").agg(
                F.sum("n").alias("n"), _sum_arrays("wsum").alias("wsum"),
                F.sum("loss_sum").alias("loss_sum"), F.sum("loss_n").alias("loss_n")).collect()
            for row in totals:
                i = row["model"]
                if i in scoring and row["loss_n"]:
                    loss = row["loss_sum"] / row["loss_n"]
                    self.history[i].append(loss)
                    if loss < best[i][0]:
                        best[i] = (loss, np.split(states[i], 3)[0])
                if i in active and row["n"] and row["wsum"]:
                    states[i] = np.asarray(row["wsum"], dtype=float) / row["n"]
            bc.unpersist()
        self.weights = {i: np.split(state, 3)[0] for i, state in states.items()}
        for i in with_val:
            if best[i][1] is not None:
                self.weights[i] = best[i][1]
        data.unpersist()
        return self

    def predict(self, df: DataFrame, model: int, keep: Sequence[str], out: str = "output") -> DataFrame:
        """Network outputs as an array column (probabilities or values)."""
        spark = df.sparkSession
        spec = self.models[model][0]
        bc = spark.sparkContext.broadcast(self.weights[model])
        schema = T.StructType([df.schema[k] for k in keep] + [T.StructField(out, T.ArrayType(T.DoubleType()))])

        def score(batches):
            for pdf in batches:
                if len(pdf) == 0:
                    continue
                x = np.stack(pdf["features"].to_numpy())
                o, _, _, _ = forward(bc.value, spec, x)
                res = pdf[list(keep)].copy()
                res[out] = list(o)
                yield res

        return df.select(*keep, "features").mapInPandas(score, schema)

    def accuracy_by_model(self, df: DataFrame, rows_of: dict[int, Column]) -> dict[int, tuple[int, float]]:
        """Held-out (rows, accuracy) of several binary (sigmoid) or softmax
        models in one scoring pass: ``rows_of`` gives each model's rows."""
        spark = df.sparkSession
        ids = sorted(rows_of)
        bc = spark.sparkContext.broadcast({i: self.weights[i] for i in ids})
        specs = {i: self.models[i][0] for i in ids}
        flags = [F.coalesce(rows_of[i], F.lit(False)).alias(f"_e{i}") for i in ids]
        data = df.select("features", F.col("label").cast("double").alias("label"), *flags)
        schema = T.StructType([T.StructField("model", T.IntegerType()), T.StructField("n", T.LongType()),
                               T.StructField("correct", T.LongType())])

        def score(batches):
            for pdf in batches:
                if len(pdf) == 0:
                    continue
                x = np.stack(pdf["features"].to_numpy())
                y = pdf["label"].to_numpy(dtype=float)
                out = []
                for i in ids:
                    sel = pdf[f"_e{i}"].to_numpy(dtype=bool)
                    if not sel.any():
                        continue
                    o, _, _, _ = forward(bc.value[i], specs[i], x[sel])
                    pred = (o[:, 0] > 0.5).astype(float) if specs[i].output == "sigmoid" else o.argmax(axis=1)
                    out.append((i, int(sel.sum()), int((pred == y[sel]).sum())))
                yield pd.DataFrame(out, columns=["model", "n", "correct"])

        rows = (data.mapInPandas(score, schema).groupBy("model")
                .agg(F.sum("n").alias("n"), F.sum("correct").alias("c")).collect())
        bc.unpersist()
        return {r["model"]: (r["n"], r["c"] / r["n"]) for r in rows}

