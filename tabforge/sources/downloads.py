"""Large files fetched in pieces into a shared folder, continued where a run stopped.

Every piece is a file of its own until its whole file is there, so many tasks fetch one large file
together, a lost task repeats one piece only, and nothing unfinished stands under a final name.
"""

from __future__ import annotations

import shutil
import sys
import urllib.error
import urllib.request
import uuid
from typing import Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.session import cut_lineage
from tabforge.sources.files import open_store

# Executors run the readers below; ship this module's code with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Transport(Protocol):
    """How files are reached.  Both calls may raise; the file then counts as failed for this run."""

    def size(self, url: str) -> int | None:
        """Bytes of the file, or None if there is none."""

    def read(self, url: str, start: int, length: int) -> bytes:
        """That part of the file."""


class WebFiles:
    """Files on a web server that gives sizes and byte ranges."""

    def __init__(self, timeout: float = 60.0):
        self.timeout = timeout

    def size(self, url: str) -> int | None:
        try:
            with urllib.request.urlopen(urllib.request.Request(url, method="HEAD"), timeout=self.timeout) as answer:
                return int(answer.headers["Content-Length"])
        except urllib.error.HTTPError as exc:
            if exc.code in (404, 410):
                return None
            raise

    def read(self, url: str, start: int, length: int) -> bytes:
        if not length:
            return b""
        request = urllib.request.Request(url, headers={"Range": f"bytes={start}-{start + length - 1}"})
        with urllib.request.urlopen(request, timeout=self.timeout) as answer:
            if answer.status != 206 and start:
                raise OSError("the server gives no parts of files")
            return answer.read(length)


def _exists(store, path: str) -> bool:
    from pyarrow.fs import FileType
    return store.get_file_info(path).type != FileType.NotFound


def _publish(store, made: str, path: str) -> None:
    """Give a complete file its name, unless a repeated task did so before."""
    try:
        store.move(made, path)
    except OSError:
        if not _exists(store, path):
            raise


def fetch_files(files: DataFrame, transport: Transport, folder: str, piece_bytes: int = 64 << 20,
                tasks: int | None = None) -> DataFrame:
    """Fetch files (name, url) into ``folder`` and return one row per name: name, url, status, size, pieces, error.

    ``status`` is fetched, missing (there is no such file) or failed; a later run takes up failed files where
    they stopped.  ``pieces`` counts what this run downloaded.  A file that already stands under its name is not
    asked for again.  Of several URLs for a name the smallest counts.  Pieces wait in ``<folder>/_pieces``; those
    of earlier, broken-off runs stay there.
    """
    tasks = tasks or files.sparkSession.sparkContext.defaultParallelism
    listed = files.where("name is not null and url is not null").groupBy("name").agg(F.min("url").alias("url"))

    def measure(batches):
        store, root = open_store(folder)
        for pdf in batches:
            for name, url in zip(pdf["name"], pdf["url"]):
                size, landed, error = None, False, None
                if "/" in name or "\\" in name or name[:1] in ("", ".", "_"):
                    error = "not a file name"
                elif landed := _exists(store, f"{root}/{name}"):
                    size = store.get_file_info(f"{root}/{name}").size
                else:
                    try:
                        size = transport.size(url)
                    except Exception as exc:  # reported, so that other files go on
                        error = f"{type(exc).__name__}: {exc}"
                yield pd.DataFrame({"name": [name], "url": [url], "size": pd.array([size], "Int64"), "landed": [landed], "error": [error]})

    def fetch(batches):
        store, root = open_store(folder)
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                own, error, made = f"{root}/_pieces/{row.name}", None, False
                path = f"{own}/{row.size}-{piece_bytes}-{row.start}"
                try:
                    if not _exists(store, path):
                        length = min(piece_bytes, row.size - row.start)
                        data = transport.read(row.url, row.start, length)
                        if len(data) != length:
                            raise OSError(f"{len(data)} of {length} bytes")
                        store.create_dir(own)
                        part = f"{path}-{uuid.uuid4().hex}"
                        with store.open_output_stream(part) as out:
                            out.write(data)
                        _publish(store, part, path)
                        made = True
                except Exception as exc:  # reported, so that other pieces go on
                    error = f"{type(exc).__name__}: {exc}"
                yield pd.DataFrame({"name": [row.name], "size": [row.size], "start": [row.start], "made": [made], "error": [error]})

    def join(batches):
        store, root = open_store(folder)
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                path, own = f"{root}/{row.name}", f"{root}/_pieces/{row.name}"
                if not _exists(store, path):
                    whole = f"{own}/whole-{uuid.uuid4().hex}"
                    with store.open_output_stream(whole) as out:
                        for start in range(0, max(row.size, 1), piece_bytes):
                            with store.open_input_stream(f"{own}/{row.size}-{piece_bytes}-{start}") as piece:
                                shutil.copyfileobj(piece, out, 1 << 20)
                    _publish(store, whole, path)
                for start in row.made:  # this run's own pieces
                    if _exists(store, piece := f"{own}/{row.size}-{piece_bytes}-{start}"):
                        store.delete_file(piece)
                yield pd.DataFrame({"name": [row.name], "joined": [True]})

    # Each step acts on the folder, so its result is kept and never computed again.
    sized = cut_lineage(listed.repartition(tasks, "name").mapInPandas(measure, "name string, url string, size long, landed boolean, error string"))
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(piece_bytes)))
    pieces = sized.where("size is not null and not landed").select("name", "url", "size", starts.alias("start"))
    pieces = cut_lineage(pieces.repartition(tasks, "name", "start").mapInPandas(fetch, "name string, size long, start long, made boolean, error string"))
    got = pieces.groupBy("name", "size").agg(F.max("error").alias("broken"), F.collect_list(F.when(F.col("made"), F.col("start"))).alias("made"))
    whole = got.where("broken is null").select("name", "size", "made").repartition(tasks, "name")
    joined = cut_lineage(whole.mapInPandas(join, "name string, joined boolean"))
    status = (F.when(F.col("landed") | F.col("joined"), "fetched").when(F.coalesce("error", "broken").isNotNull(), "failed").otherwise("missing"))
    return (sized.join(got.drop("size"), "name", "left").join(joined, "name", "left")
            .select("name", "url", status.alias("status"), "size", F.coalesce(F.size("made"), F.lit(0)).alias("pieces"), F.coalesce("error", "broken").alias("error")))
