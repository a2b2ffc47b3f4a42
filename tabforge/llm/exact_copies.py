"""Exact copies of texts by counting quotient filters, confirmed on the texts themselves.

1. Each task puts the 64-bit fingerprints of its texts into counting quotient
   filters, one for each range of fingerprints.
2. The filters of a range merge by their sorted remainders.  Nothing is lost, as a
   fingerprint can be read back from its place and remainder.
3. Only texts whose fingerprint counts more than once are compared, byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.text import lower_ascii
from tabforge.session import scratch_path

#: Fingerprints that a merged filter holds on average, and that a task holds before it writes its filters.
FILTER, HELD = 1 << 17, 1 << 22
#: Parts in which the rows of one text meet its group, so that a very common text is spread over tasks.
PARTS = 64
FILTERS = "part long, size int, ends binary, remainders binary, repeated binary, counts binary"


def pack(prints: np.ndarray, counts: np.ndarray, bits: int) -> dict:
    """A counting quotient filter of sorted distinct fingerprints of ``bits`` bits.

    There are about as many quotients (the high bits) as fingerprints.  ``ends``
    has for each quotient a one per remainder and then a zero.
    """
    size = len(prints)
    low = np.uint64(bits - _quotient_bits(size))
    quotients = (prints >> low).astype(np.int64)
    ends = np.zeros(size + (1 << _quotient_bits(size)), np.uint8)
    ends[quotients + np.arange(size)] = 1
    remainders = (prints & _ones(int(low))).astype("<u8").view(np.uint8).reshape(size, 8)
    repeated = np.flatnonzero(counts > 1)
    return {"size": size, "ends": np.packbits(ends).tobytes(), "remainders": remainders[:, :-(-int(low) // 8)].tobytes(),
            "repeated": repeated.astype("<u4").tobytes(), "counts": counts[repeated].astype("<i8").tobytes()}


def unpack(found: dict, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of a filter, in order, and their counts."""
    size = found["size"]
    low = bits - _quotient_bits(size)
    ends = np.unpackbits(np.frombuffer(found["ends"], np.uint8))
    quotients = np.flatnonzero(ends) - np.arange(size)
    remainders = np.zeros((size, 8), np.uint8)
    remainders[:, :-(-low // 8)] = np.frombuffer(found["remainders"], np.uint8).reshape(size, -1)
    counts = np.ones(size, np.int64)
    counts[np.frombuffer(found["repeated"], "<u4")] = np.frombuffer(found["counts"], "<i8")
    return quotients.astype(np.uint64) << np.uint64(low) | remainders.view("<u8")[:, 0], counts


def merge(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in order with their summed counts."""
    order = np.argsort(prints, kind="stable")
    prints = prints[order]
    first = np.flatnonzero(np.r_[True, prints[1:] != prints[:-1]][:len(prints)])
    return prints[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _quotient_bits(size: int) -> int:
    return max(size - 1, 0).bit_length()


def _ones(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def _filters(part_bits: int):
    """Filters of a task's fingerprints, one for each value of their first ``part_bits`` bits."""
    bits = 64 - part_bits

    def write(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        prints = np.concatenate(held)
        prints, counts = merge(prints, np.ones(len(prints), np.int64))
        part = prints >> np.uint64(bits) if part_bits else np.zeros(len(prints), np.uint64)
        cuts = np.r_[np.flatnonzero(np.r_[True, part[1:] != part[:-1]]), len(part)]
        for at in range(0, len(cuts) - 1, 1000):
            yield pa.RecordBatch.from_pylist(
                [{"part": int(part[a]), **pack(prints[a:b] & _ones(bits), counts[a:b], bits)}
                 for a, b in zip(cuts[at:at + 1000], cuts[at + 1:at + 1001])], schema)

    schema = pa.schema([("part", pa.int64()), ("size", pa.int32()), *[(n, pa.binary()) for n in ("ends", "remainders", "repeated", "counts")]])

    def run(batches):
        held, n = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch.column("fingerprint").to_numpy().view(np.uint64))
                n += batch.num_rows
            if n >= HELD:
                yield from write(held)
                held, n = [], 0
        if held:
            yield from write(held)

    return run


def repeated_fingerprints(rows: DataFrame, n_rows: int) -> DataFrame:
    """The values of the long column ``fingerprint`` that occur more than once among ``n_rows`` rows."""
    part_bits = max(0, (n_rows // FILTER).bit_length())
    bits = 64 - part_bits

    def run(own: pa.Table) -> pa.Table:
        prints, counts = (np.concatenate(x) for x in zip(*(unpack(f, bits) for f in own.to_pylist())))
        prints, counts = merge(prints, counts)
        high = np.uint64(own.column("part")[0].as_py() << bits if part_bits else 0)
        return pa.table({"fingerprint": (prints[counts > 1] | high).view(np.int64)})

    return rows.select("fingerprint").mapInArrow(_filters(part_bits), FILTERS).groupBy("part").applyInArrow(run, "fingerprint long")


def group_exact(docs: DataFrame, *, key: str = "doc_id", text: str = "text", same: Column | None = None) -> DataFrame:
    """Per row: key, keep_id (the largest key with an equal text), group_size, kept and text_sha256.

    Texts are equal when ``same`` is, byte by byte; by default that is the text
    with A-Z in lower case and null as empty.  Rows that repeat a key are copies
    like any others, and all those with the largest key are marked as kept.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "exact-copies")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    body = F.coalesce(lower_ascii(F.col(f"`{text}`").cast("string")) if same is None else same, F.lit(""))
    rows = docs.select(F.col(f"`{key}`").alias("key"), body.alias("body"))
    part = F.pmod(F.xxhash64("key"), F.lit(PARTS)).cast("int")
    own = stored(rows.select("key", part.alias("part"), F.xxhash64("body").alias("fingerprint"), F.unhex(F.sha2("body", 256)).alias("digest")), "own")
    repeated = stored(repeated_fingerprints(own, own.count()), "repeated")
    # Grouped by the text itself; each task first joins its own copies.  ``parts`` has a bit for each part with copies.
    groups = (rows.withColumn("fingerprint", F.xxhash64("body")).join(repeated, "fingerprint", "left_semi")
              .withColumn("part", part).groupBy("body")
              .agg(F.max("key").alias("keep_id"), F.count("*").alias("group_size"), F.bit_or(F.expr("shiftleft(1L, part)")).alias("parts"))
              .where("group_size > 1")
              .select(F.unhex(F.sha2("body", 256)).alias("digest"), "keep_id", "group_size",
                      F.explode(F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.getbit("parts", p) == 1)).alias("part")))
    found = own.join(stored(groups, "groups"), ["digest", "part"], "left")
    keep = F.when(F.col("group_size").isNull(), F.col("key")).otherwise(F.col("keep_id"))
    return found.select(F.col("key").alias(key), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("key").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of equal texts, unchanged."""
    key = options.get("key", "doc_id")
    return docs.join(group_exact(docs, **options).where("kept").select(key), key, "left_semi").select(*docs.columns)


def equal_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for the case of A-Z."""
    return group_exact(spark.read.parquet(f"{sf_dir}/documents.parquet"))
