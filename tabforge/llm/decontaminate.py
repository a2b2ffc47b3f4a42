"""Benchmark passages in documents, by a prefix-filtered set join of word windows.

Each benchmark item gives windows of consecutive words.  A window can only lie
in a document that holds its rarest word, so that one word (the prefix of a
containment join) finds the candidates; its place in the window then gives the
only place in the document where the whole window can start, and the words
there are compared one by one.

Everything is built from DataFrame functions, with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tabforge.llm.text import lower_ascii
from tabforge.session import scratch_path

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
#: Windows up to this number are held by every task; beyond it, documents and windows meet in a shuffle.
HELD_WINDOWS = 50_000


def words_of(text: Column) -> Column:
    """Words of digits, lower-case ASCII letters and characters beyond ASCII.  Only the first
    and the last entry may be empty (where the text starts or ends between words)."""
    return F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN_WORDS, -1)


def _without_empty(words: Column) -> Column:
    return F.filter(words, lambda w: w != "")


def benchmark_windows(items: DataFrame, docs: DataFrame, *, item: str, text: str, doc_text: str, size: int) -> DataFrame:
    """One row per distinct window: its words, its rarest word with that word's offset, and its items.

    Rarity is the number of uses in all documents, then the longer word.
    """
    spark = items.sparkSession
    path = scratch_path(spark, "benchmark-windows")
    words = items.select(F.col(item).cast("string").alias("item"), _without_empty(words_of(F.col(text))).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    (words.select("item", "words", F.explode(starts).alias("start"))
     .select("item", F.slice("words", F.col("start"), F.lit(size)).alias("window"))
     .groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items")).write.parquet(f"{path}/windows"))
    windows = spark.read.parquet(f"{path}/windows")
    windows.select(F.explode("window").alias("word")).distinct().write.parquet(f"{path}/words")
    # Spark broadcasts the benchmark's words when they are few; uses are summed before any shuffle.
    used = (docs.select(F.explode(words_of(F.col(doc_text))).alias("word"))
            .join(spark.read.parquet(f"{path}/words"), "word", "left_semi").groupBy("word").count())
    placed = windows.select("window", "items", F.posexplode("window").alias("offset", "word")).join(used, "word", "left")
    rarest = F.min_by(F.struct("word", "offset"), F.struct(F.coalesce("count", F.lit(0)), -F.char_length("word"), "word", "offset"))
    (placed.groupBy("window").agg(rarest.alias("rare"), F.first("items").alias("items"))
     .select("window", "items", F.col("rare.word").alias("rare_word"), F.col("rare.offset").alias("offset")).write.parquet(f"{path}/rarest"))
    return spark.read.parquet(f"{path}/rarest")


def matches(docs: DataFrame, windows: DataFrame, *, key: str = "doc_id", text: str = "text",
            held_windows: int = HELD_WINDOWS) -> DataFrame:
    """Every place where a window occurs: key, start (from 0), size and items."""
    words = docs.select(F.col(key).alias("key"), words_of(F.col(text)).alias("words"))
    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (start + F.size("window") <= F.size("words"))  # length and position
    same = F.slice("words", start + 1, F.size("window")) == F.col("window")
    if windows.count() <= held_windows:
        found = (words.select("key", "words", F.posexplode("words").alias("at", "rare_word"))
                 .join(F.broadcast(windows), "rare_word").where(fits).where(same))
    else:
        # Only the word and its place are shuffled; the documents that have candidates join again.
        places = (words.select("key", F.posexplode("words").alias("at", "rare_word"))
                  .join(windows.select("rare_word", "offset", "window", "items"), "rare_word"))
        found = places.join(words, "key").where(fits).where(same)
    return found.select("key", start.alias("start"), F.size("window").alias("size"), "items")


def contamination(docs: DataFrame, items: DataFrame, *, key: str = "doc_id", text: str = "text", item: str = "item_id",
                  item_text: str = "text", size: int = WINDOW_WORDS, held_windows: int = HELD_WINDOWS) -> DataFrame:
    """Per document with a hit: ``n_hit`` words inside occurring windows, and the sorted ``items``.

    ``key`` must be unique.  An item shorter than ``size`` words is one window;
    an item or document without words matches nothing.
    """
    windows = benchmark_windows(items, docs, item=item, text=item_text, doc_text=text, size=size)
    found = matches(docs, windows, key=key, text=text, held_windows=held_windows)
    ends = F.col("start") + F.col("size")
    before = F.max(ends).over(W.partitionBy("key").orderBy("start", "size").rowsBetween(W.unboundedPreceding, -1))
    fresh = F.greatest(ends - F.greatest(F.col("start"), F.coalesce(before, F.lit(0))), F.lit(0))
    return (found.withColumn("fresh", fresh).groupBy("key")
            .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .withColumnRenamed("key", key))


def remove_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents in which no benchmark window occurs, unchanged."""
    key = options.get("key", "doc_id")
    return docs.join(contamination(docs, items, **options).select(key), key, "left_anti").select(*docs.columns)


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items and the words they cover in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    words = words_of(F.col("text"))
    n_words = (F.size(words) - (F.element_at(words, 1) == "").cast("int")
               - ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int"))
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return docs.select("doc_id", n_words.cast("long").alias("n_words")).join(found, "doc_id", "left").select(
        "doc_id", "n_words", hit.alias("n_hit"), F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
