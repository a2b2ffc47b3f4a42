"""Near-duplicate documents by a MinHash LSH forest, confirmed on full shingle sets.

1. Every text becomes a set of word shingles, a MinHash signature and a
   fingerprint.  Texts with equal sets are one from here on.
2. Each tree of the forest orders all signatures from another place on.  Texts
   whose first values agree are neighbours there; in a crowded region those with
   the longest common prefix are compared first.  Each text names its most
   similar neighbours.
3. Named pairs are compared on their full sets, and links joined to components.
4. Where a region held more neighbours than were named, the full sets of its texts
   of different components are compared, block by block, so that no link is left out.

All tables between steps are written to the shared folder.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.llm.text import NOT_SPACE, add_columns, number_words
from tabforge.session import scratch_path

TREES, DEPTH = 12, 4  # orders of the forest, and values that neighbours share at least
VALUES = TREES * DEPTH
#: Neighbours that a text names at first in each tree, and texts that are compared at a time.
NAMED, REGION = 6, 1024
#: Shingles in a block of whole sets.
BLOCK = 500_000
#: Estimates fall short of the true similarity by less than this (over five standard errors at 80 percent): a pair
#: that the forest finds is lost this way once in millions, far less often than the forest misses one.
SLACK = 0.3
FACTORS = np.random.default_rng(11).integers(1, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 64-bit shingle codes of all texts in order, sorted within each, and how many each has.

    A text with fewer words than a shingle has its whole sequence as one.
    """
    codes, distinct, size = number_words([t.encode().lower() if t else b"" for t in texts], NOT_SPACE)
    word = np.array([xxhash.xxh3_64_intdigest(w) for w in distinct.to_pylist()], np.uint64)[codes]
    mix = lambda a, b: (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b
    n = max(0, len(word) - words + 1)
    code = np.zeros(n, np.uint64)
    for k in range(words):
        code = mix(code, word[k:k + n])
    out, ends = [], np.cumsum(size)
    for start, end in zip((ends - size).tolist(), ends.tolist()):
        if end - start >= words:
            own = np.sort(code[start:end - words + 1])
            out.append(own[np.r_[True, own[1:] != own[:-1]]])
        elif end > start:
            whole = np.full(1, end - start, np.uint64)
            for w in word[start:end]:
                whole = mix(whole, w)
            out.append(whole)
        else:
            out.append(word[:0])
    return np.concatenate(out) if out else word, np.fromiter(map(len, out), np.int64, len(out))


def sketches(docs: DataFrame, *, key: str, text: str, words: int) -> DataFrame:
    """Per text: key, n_shingles, fingerprint of the set, and signature (null without words)."""

    def apply(texts):
        codes, size = shingle_sets(texts, words)
        some = np.flatnonzero(size)
        start = (np.cumsum(size) - size)[some]
        codes = codes ^ (codes >> np.uint64(31))
        signature = np.empty((len(some), VALUES), ">u4")
        print_of = np.zeros((len(size), 2), np.uint64)  # 128 bits: equal ones mean equal sets
        if len(some):
            for k, factor in enumerate(FACTORS):
                signature[:, k] = np.minimum.reduceat(codes * factor, start) >> np.uint64(32)
            for half, (shift, factor) in enumerate(((27, 0x94D049BB133111EB), (33, 0xFF51AFD7ED558CCD))):
                mixed = (codes ^ (codes >> np.uint64(shift))) * np.uint64(factor)
                print_of[some, half] = np.add.reduceat(mixed ^ (mixed >> np.uint64(32)), start)
        values = np.full(len(size), None, object)
        values[some] = [row.tobytes() for row in signature]
        return [size, [row.tobytes() for row in print_of], values.tolist()]

    new = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("fingerprint", T.BinaryType()),
                        T.StructField("signature", T.BinaryType())])
    return add_columns(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), lambda: apply, new, keep=["key"])


def _orders(batches):
    """A row per text and tree: the values that neighbours share, and a short form of all values from there on."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), ">u4").reshape(-1, VALUES)
        for tree in range(TREES):
            turned = np.roll(values, -tree * DEPTH, axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(values), tree, np.int32)), pa.array([r.tobytes() for r in turned[:, :DEPTH]], pa.binary()),
                 pa.array([r.tobytes() for r in (turned & 255).astype(np.uint8)], pa.binary()), batch.column("key")],
                names=["tree", "prefix", "rest", "key"])


def _named(keys: np.ndarray, rest: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, bool]:
    """Each text's most similar others of one region, and whether there were more than it names."""
    pairs, more = [], False
    for at in range(0, len(keys), 128):
        share = (rest[at:at + 128, None] == rest[None]).mean(2)
        own = np.arange(len(share))
        share[own, at + own] = -1
        more = more or bool(((share >= least).sum(1) > NAMED).any())
        near = np.argsort(-share, axis=1, kind="stable")[:, :NAMED]
        row, column = np.nonzero(np.take_along_axis(share, near, 1) >= least)
        pairs.append((keys[at + row], keys[near[row, column]]))
    a, b = (np.concatenate(x) for x in zip(*pairs))
    return np.minimum(a, b), np.maximum(a, b), more


FOUND = "a long, b long, tree int, prefix binary"


def _neighbours(least: float):
    """Pairs (a, b) from rows in the order of their tree, and the tree and prefix of each region that
    is not compared in full: it names too few, outgrows a block of REGION rows, or lies at the edge
    of a partition and may go on in the next."""
    types = [pa.int64(), pa.int64(), pa.int32(), pa.binary()]

    def out(own, unfinished):
        columns = []
        if len(own) > 1:
            rest = np.frombuffer(b"".join(r[2] for r in own), np.uint8).reshape(-1, VALUES)
            a, b, more = _named(np.array([r[3] for r in own], np.int64), rest, least)
            unfinished = unfinished or more
            if len(a):
                columns.append([a, b, [None] * len(a), [None] * len(a)])
        if unfinished:
            columns.append([[None], [None], [own[0][0]], [own[0][1]]])
        for c in columns:
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(c, types)], names=["a", "b", "tree", "prefix"])

    def run(batches):
        rows, unfinished = [], True
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("tree", "prefix", "rest", "key"))):
                if rows and rows[-1][:2] != row[:2]:
                    yield from out(rows, unfinished)
                    rows, unfinished = [], False
                elif len(rows) == REGION:
                    yield from out(rows, True)
                    rows, unfinished = rows[REGION // 2:], True
                rows.append(row)
        if rows:
            yield from out(rows, True)

    return run


def _across(percent: int):
    """Links between different components in one block of a region.  Each text that asks is linked
    to one text of each component, which joins them as well as all links would."""

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("asks")
        others = block.num_rows - sum(block.column("asks").to_pylist())
        keys, component = block.column("key").to_numpy(), block.column("component").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in block.column("set").to_pylist()]
        size = np.array([len(x) for x in sets])
        start = np.cumsum(size) - size
        code = np.unique(np.concatenate(sets), return_inverse=True)[1]
        own, pairs = np.zeros(len(code), bool), [np.zeros((2, 0), np.int64)]
        for ask in range(others, len(keys)) if others else ():
            shingles = code[start[ask]:start[ask] + size[ask]]
            own[shingles] = True
            both = np.add.reduceat(own[code[:size[:others].sum()]], start[:others], dtype=np.int64)
            own[shingles] = False
            linked = 100 * both >= percent * (size[ask] + size[:others] - both)
            linked = np.flatnonzero(linked & (component[:others] != component[ask]))
            linked = linked[np.unique(component[linked], return_index=True)[1]]
            pairs.append(np.stack([np.full(len(linked), keys[ask]), keys[linked]]))
        a, b = np.concatenate(pairs, axis=1)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def links_across(rows: DataFrame, joined: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between texts of the same region whose components differ.

    ``rows`` are whole regions: tree, prefix, key and n_shingles.  The texts
    outside a region's largest component ask all of the region, both in blocks
    of about BLOCK shingles; so a region that is one component costs nothing.
    """
    region = ["tree", "prefix"]
    rows = rows.join(joined, "key", "left").withColumn("component", F.coalesce("component", "key"))
    sizes = (rows.groupBy(*region, "component").agg(F.sum("n_shingles").alias("n"))
             .groupBy(*region).agg(F.sum("n").alias("total"), F.max(F.struct("n", "component")).alias("main"))
             .where("total > main.n")
             .select(*region, F.col("main.component").alias("main"), F.ceil(F.col("total") / BLOCK).alias("blocks"),
                     F.ceil((F.col("total") - F.col("main.n")) / BLOCK).alias("ask_blocks")))

    def places(asks: bool, own: str, every: str):
        """The row's own block on its side, against every block of the other side."""
        block = F.pmod(F.xxhash64("key"), own)
        return F.transform(F.sequence(F.lit(0).cast("long"), F.col(every) - 1), lambda other: F.struct(
            F.lit(asks).alias("asks"), (other if asks else block).alias("i"), (block if asks else other).alias("j")))

    asked, asking = places(False, "blocks", "ask_blocks"), places(True, "ask_blocks", "blocks")
    place = F.when(F.col("component") == F.col("main"), asked).otherwise(F.concat(asked, asking))
    return (rows.join(sizes, region).join(sets, "key").select(*region, "key", "component", "set", F.inline(place))
            .groupBy(*region, "i", "j").applyInArrow(_across(percent), "a long, b long").distinct())


def _confirmed(percent: int):
    def run(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist()):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def components(links: DataFrame) -> DataFrame:
    """The smallest key that each linked key reaches: columns key and component.

    Edges are turned into stars around the smallest keys, in rounds of joins;
    each round is written to the shared folder.
    """
    spark, path = links.sparkSession, scratch_path(links.sparkSession, "components")
    state, edges = None, links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    for turn in range(1000):
        edges.write.parquet(f"{path}/{turn}")
        edges = spark.read.parquet(f"{path}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = (large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least).where("u != v").distinct())
    return edges.toDF("key", "component")


def group_copies(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: key, n_shingles, component_id and kept (the smallest key of its component).

    Documents are linked when their sets of ``words``-word shingles share
    ``percent`` or more of their union.  ``key`` is a unique integer.  A null
    or empty text has no shingles and is linked with nothing.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "near-copies")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    own = stored(sketches(docs, key=key, text=text, words=words), "sketches")
    same, least = ["fingerprint", "n_shingles"], percent / 100 - SLACK
    distinct = stored(own.where("n_shingles > 0").groupBy(*same)
                      .agg(F.min("key").alias("key"), F.first("signature").alias("signature")), "distinct")
    order = ["tree", "prefix", "rest", "key"]
    rows = distinct.select("key", "signature").mapInArrow(_orders, "tree int, prefix binary, rest binary, key long")
    found = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(_neighbours(least), FOUND).distinct(), "found")
    pairs = found.where("a is not null").select("a", "b")
    regions = found.where("a is null").select("tree", "prefix")
    unfinished = stored(rows.join(regions, ["tree", "prefix"]).select("tree", "prefix", "key")
                        .join(distinct.select("key", "n_shingles"), "key"), "unfinished")
    named = stored(pairs.select(F.explode(F.array("a", "b")).alias("key")).union(unfinished.select("key")).distinct(), "named")

    def sets(texts):
        codes, size = shingle_sets(texts, words)
        ends = np.cumsum(size)
        return [[codes[a:b].tobytes() for a, b in zip(ends - size, ends)]]

    wanted = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(named, "key", "left_semi")
    full = stored(add_columns(wanted, lambda: sets, T.StructType([T.StructField("set", T.BinaryType())]), keep=["key"]), "sets")

    links = (pairs.join(full.toDF("a", "set_a"), "a").join(full.toDF("b", "set_b"), "b")
             .mapInArrow(_confirmed(percent), "a long, b long"))
    joined = stored(components(links), "joined")
    joined = components(joined.toDF("a", "b").union(links_across(unfinished, joined, full, percent)))
    groups = distinct.select(*same, "key").join(joined, "key", "left").select(*same, F.coalesce("component", "key").alias("component"))
    empty = own.where("n_shingles = 0").select("key", "n_shingles", F.col("key").alias("component"))
    found = own.where("n_shingles > 0").join(groups, same).select("key", "n_shingles", "component").union(empty)
    return found.select(F.col("key").alias(key), "n_shingles", F.col("component").alias("component_id"),
                        (F.col("key") == F.col("component")).alias("kept"))


def drop_copies(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of near copies, unchanged."""
    key = options.get("key", "doc_id")
    return docs.join(group_copies(docs, **options).where("kept").select(key), key, "left_semi").select(*docs.columns)


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies among all documents, by 3-word shingles that agree to 85 percent."""
    return group_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, percent=85)
