"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

The driver reads a model file once and ships its piece table.  Tasks encode the
distinct words of their texts together: one flat array of symbols for all
words, and in each round every word merges its best-ranked pair, until no pair
is left.  Results equal those of the sentencepiece library for BPE models with
byte fallback and identity normalisation.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.llm.text import add_columns

SPACE = "▁"  # stands for a space inside pieces
NO_PAIR = np.iinfo(np.int64).max
#: Words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


class PieceTable:
    """Pieces, merge ranks and byte ids of one SentencePiece BPE model."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.vocab_size()
        self.end_id = model.eos_id()
        names = [model.id_to_piece(i) for i in range(n)]
        text = {names[i]: i for i in range(n)
                if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        # Symbols are pieces (their id) or characters without a piece (n + code point).
        self.symbol_of_char = np.arange(0x110000, dtype=np.int64) + n
        for piece, i in text.items():
            if len(piece) == 1:
                self.symbol_of_char[ord(piece)] = i
        self.n, self.width = n, n + 0x110000
        order = np.argsort([-model.get_score(i) for i in range(n)], kind="stable")
        self.piece_of_rank = order
        rank = np.empty(n, np.int64)
        rank[order] = np.arange(n)
        pairs = {}
        hasty = np.zeros(n, bool)  # a longer piece made from this one may merge before a second copy of it
        symbol = lambda s: text.get(s, self.symbol_of_char[ord(s)] if len(s) == 1 else None)
        for piece, i in text.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[int(left) * self.width + int(right)] = rank[i]
                    for part in (left, right):
                        if part < n and rank[part] > rank[i]:
                            hasty[part] = True
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.hasty_rank = hasty[order]
        self.symbol_of_char[ord(" ")] = self.symbol_of_char[ord(SPACE)]
        # Merges stay inside words when no piece runs on from a letter to an ASCII mark, or from
        # anything to a space or line end.
        self.has_words = not any(re.search(f"[A-Za-zÀ-ÿ][!-@[-`{{-~]|[^{SPACE}]{SPACE}|[^\n]\n", p) for p in text)
        surface = [b"" if model.is_control(i) else names[i].replace(SPACE, " ").encode() for i in range(n)]
        for b, i in enumerate(self.byte_ids.tolist()):
            surface[i] = bytes([b])
        surface[model.unk_id()] = " ⁇ ".encode()
        self.surface = pa.array(surface, pa.binary())

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NO_PAIR)

    def encode_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """Ids of each word, by merge rounds over all words at once."""
        symbols = self.symbol_of_char[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        rank = np.full(len(symbols), NO_PAIR)  # of the pair that starts here
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        ready: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(word)]))
            if (over := best == NO_PAIR).any():
                ready.append((word[over], symbols[over]))
                symbols, word, rank, best = (x[~over] for x in (symbols, word, rank, best))
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == best)
            # Of pairs that overlap, the leftmost merges: every other one of a run.
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(hit) > 1], np.arange(len(hit)), 0))
            first = np.r_[True, word[hit[1:]] != word[hit[:-1]]]
            run = np.maximum(run, np.maximum.accumulate(np.where(first, np.arange(len(hit)), 0)))
            hit = hit[((np.arange(len(hit)) - run) % 2 == 0) & (first | ~self.hasty_rank[best[hit]])]
            symbols[hit] = self.piece_of_rank[rank[hit]]
            stay = np.ones(len(symbols), bool)
            stay[hit + 1] = False
            at = np.cumsum(stay)[hit] - 1  # of the merged symbols, once the others close up
            symbols, word, rank = symbols[stay], word[stay], rank[stay]
            rank[at] = NO_PAIR
            touched = np.zeros(len(symbols) + 1, bool)
            touched[at] = touched[at - 1] = True  # the last place takes what falls before the first
            changed = np.flatnonzero(touched[:len(symbols) - 1])
            same = word[changed] == word[changed + 1]
            rank[changed[same]] = self._ranks(symbols[changed[same]], symbols[changed[same] + 1])
        if not ready:
            return [()] * len(words)
        word, symbols = (np.concatenate(x) for x in zip(*ready))
        order = np.argsort(word, kind="stable")
        ends = np.searchsorted(word[order], np.arange(len(words) + 1)).tolist()
        flat, n = symbols[order].tolist(), self.n
        out = [tuple(flat[a:b]) for a, b in zip(ends, ends[1:])]
        for w in set(word[symbols >= n].tolist()):  # characters without a piece: their bytes
            out[w] = tuple(chain.from_iterable(
                (s,) if s < n else self.byte_ids[list(chr(s - n).encode())].tolist() for s in out[w]))
        return out

    def _split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts in order, and the number of words before each text's end."""
        raw = [(" " + t.replace(SPACE, " ")).encode() if t else b"" for t in texts]
        ends = np.cumsum([len(r) for r in raw])
        data = np.frombuffer(b"".join(raw), np.uint8)
        start = np.zeros(len(data) + 1, bool)
        start[0] = start[ends] = True
        if self.has_words and len(data):
            letter = (data | 32) - np.uint8(97) < 26
            letter[1:] |= data[:-1] == 0xC3  # À-ÿ
            mark = (data < 128) & ~letter
            start[1:-1] |= letter[:-1] & mark[1:]
            start[1:-1] |= ((data[1:] == 32) | (data[1:] == 10)) & (data[1:] != data[:-1])
        at = np.flatnonzero(start).astype(np.int32)
        words = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data))
        return words, np.searchsorted(at, ends)

    def encoder(self):
        """A function from texts to one array of ids per text (without the end id); it remembers words."""
        known: dict[str, tuple[int, ...]] = {}

        def encode(texts: list[str]) -> pa.ListArray:
            words, text_ends = self._split(texts)
            coded = words.dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            fresh = [w for w in distinct if w not in known]
            known.update(zip(fresh, self.encode_words(fresh)))
            ids = [known[w] for w in distinct]
            flat = np.fromiter(chain.from_iterable(ids), np.int32)
            size = np.fromiter(map(len, ids), np.int64, len(ids))
            word = coded.indices.to_numpy()
            ends = np.r_[0, np.cumsum(size[word])]
            first = (np.cumsum(size) - size)[word]
            tokens = flat[np.repeat(first - ends[:-1], size[word]) + np.arange(ends[-1])]
            return pa.ListArray.from_arrays(pa.array(np.r_[0, ends[text_ends]].astype(np.int32)), pa.array(tokens))

        return encode

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids; bytes that form no character become U+FFFD."""
        surfaces = pa.ListArray.from_arrays(ids.offsets, self.surface.take(ids.values))
        out = []
        for raw in pc.binary_join(surfaces, b"").to_pylist():
            try:
                text = raw.decode()
            except UnicodeDecodeError:
                text = re.sub("[\udc80-\udcff]", "\ufffd", raw.decode(errors="surrogateescape"))
            out.append(text[1:] if text.startswith(" ") else text)
        return out


def encode_and_decode(docs: DataFrame, model_path: str, *, text: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """Add ``ids`` (pieces and the end id) and ``decoded`` (the text they give back).

    A null or empty text has the end id alone and decodes to an empty text.
    Every text is encoded whole; columns named ids or decoded are replaced.
    """
    table = docs.sparkSession.sparkContext.broadcast(PieceTable(model_path))

    def start():
        pieces = table.value
        encode = pieces.encoder()

        def apply(texts):
            ids = encode([t or "" for t in texts])
            ends = ids.offsets.to_numpy()
            flat = np.insert(ids.values.to_numpy(), ends[1:], pieces.end_id)
            ids = pa.ListArray.from_arrays(pa.array(ends + np.arange(len(ends), dtype=np.int32)), pa.array(flat))
            return [ids, pieces.decode(ids)]

        return apply

    new = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return add_columns(docs, start, new, text=text, keep=keep)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def subword_round_trip(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    coded = encode_and_decode(docs, model_path or default_model(), keep=["doc_id"])
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
