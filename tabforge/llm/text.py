"""Shared helpers: batches of text for Python tasks, splits and bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text that a Python task holds as objects at a time.
BATCH_BYTES = 4_000_000


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of ``column``;
    a longer text stands alone and stays whole."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            base = size[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(size, base + limit, side="right")))
            yield batch.slice(at, end - at)
            at = end


def add_columns(docs: DataFrame, start: Callable[[], Callable[[list], list]], new: T.StructType, *,
                text: str = "text", keep: list[str] | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """Columns computed in Python from each whole text.

    ``start`` runs once per task and returns a function from a list of texts
    (None where null) to one array or list per field of ``new``.  ``keep``
    names the input columns to carry (default all); those that clash with a
    new name are replaced.  The function also gets the values of the columns in
    ``also``, one list each.
    """
    made = {f.name.lower() for f in new.fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in made]
    source = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)],
                         *[F.col(f"`{c}`").alias(f"also{i}") for i, c in enumerate(also)],
                         F.col(f"`{text}`").cast("string").alias("the_text"))
    out = T.StructType([T.StructField(c, docs.schema[c].dataType) for c in kept] + new.fields)
    names = out.names
    arrow = [_arrow_type(f.dataType) for f in new.fields]

    def run(batches):
        apply = start()
        for batch in slices(batches, "the_text"):
            values = apply(batch.column("the_text").to_pylist(),
                           *[batch.column(f"also{i}").to_pylist() for i in range(len(also))])
            arrays = [v if isinstance(v, pa.Array) else pa.array(v, type=t) for v, t in zip(values, arrow)]
            yield pa.RecordBatch.from_arrays([batch.column(f"c{i}") for i in range(len(kept))] + arrays, names=names)

    return source.mapInArrow(run, out)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow_type(kind.elementType))
    if isinstance(kind, T.StructType):
        return pa.struct([(f.name, _arrow_type(f.dataType)) for f in kind.fields])
    return {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
            "boolean": pa.bool_(), "binary": pa.binary()}[kind.simpleString()]


def fold(key: str, n: int) -> Column:
    """Stable fold 0..n-1 of a row: CRC-32 of the key as text (null: empty)."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % n


def bounded_sample(rows: DataFrame, key: str, n: int, by: str) -> DataFrame:
    """About ``n`` rows chosen by a hash of ``key``, or all when there are no
    more; the same rows each time.  For fitting classifiers only.

    Each value of ``by`` has its share of the sample, and at least a twentieth
    of ``n`` (or half of an equal share, among many values) or all its rows.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(F.col(by).cast("string")).count().collect()}
    total = sum(sizes.values())
    if total <= n:
        return rows
    least = n / max(20, 2 * len(sizes))
    shares = [x for value, size in sizes.items() for x in (F.lit(value), F.lit(int((1 << 30) * min(1.0, max(n / total, least / size)))))]
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < F.create_map(*shares)[F.col(by).cast("string")])


def lower_ascii(col: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(col) == F.char_length(col), F.lower(col)).otherwise(
        F.translate(col, upper, upper.lower()))


def texts_by_label(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Texts of each label in turn, from batches of a ``lang`` and a ``text`` column."""
    for batch in slices(batches, "text"):
        labels, texts = batch.column("lang").to_pylist(), batch.column("text").to_pylist()
        for label in dict.fromkeys(labels):
            yield label, [t for own, t in zip(labels, texts) if own == label]


def number_words(texts: list[bytes], inside: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words of UTF-8 texts: longest runs of bytes that are ``inside`` (a flag per byte value).

    Returns the word numbers of all texts in order, the distinct words that
    they number (with unused entries for what lies between words), and how many
    words each text has.
    """
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if not len(data):
        return np.zeros(0, np.int64), pa.array([], pa.binary()), np.zeros(len(texts), np.int64)
    word = inside[data]
    start = np.ones(len(data) + 1, bool)
    start[1:-1] = word[1:] != word[:-1]
    start[ends] = True
    at = np.flatnonzero(start).astype(np.int32)
    runs = pa.BinaryArray.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
    runs, word = runs.dictionary_encode(), word[at[:-1]]
    before = np.r_[0, np.cumsum(word)][np.searchsorted(at, np.r_[0, ends])]
    return runs.indices.to_numpy()[word], runs.dictionary, np.diff(before)


BYTES = np.arange(256)
NOT_SPACE = (BYTES != 32) & ((BYTES < 9) | (BYTES > 13))
LETTER = (BYTES >= 128) | ((BYTES >= 97) & (BYTES <= 122))


def letter_words(texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Lower-case words of ASCII letters and characters beyond ASCII, as ``number_words`` returns them."""
    codes, words, size = number_words([t.lower().encode() if t else b"" for t in texts], LETTER)
    return codes, words.cast(pa.string()).to_pylist(), size
