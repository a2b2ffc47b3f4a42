"""Downloads in pieces, with a transport that the test controls."""

import os

import pytest

from tabforge.sources import downloads

# Made-up files: one of several pieces, one that ends with a piece, an empty one.
FILES = {"a.zip": bytes(range(256)) * 10, "b.zip": b"x" * 2000, "empty.zip": b""}


class Remote:
    """Serves FILES, notes every call in a folder, and breaks off beyond ``stop_at``."""

    def __init__(self, log, stop_at=1 << 40):
        self.log, self.stop_at = str(log), stop_at

    def _note(self, text):
        with open(f"{self.log}/calls", "a") as out:
            out.write(text + "\n")

    def size(self, url):
        self._note(f"size {url}")
        if url == "/bad.zip":
            raise ConnectionError("unreachable")
        data = FILES.get(url[1:])
        return None if data is None else len(data)

    def read(self, url, start, length):
        if start + length > self.stop_at:
            raise ConnectionError("broken off")
        self._note(f"read {url} {start}")
        return FILES[url[1:]][start:start + length]


def calls(log):
    path = f"{log}/calls"
    lines = open(path).read().split("\n")[:-1] if os.path.exists(path) else []
    open(path, "w").close()
    return lines


def test_broken_off_files_go_on(spark, tmp_path):
    names = [*FILES, "gone.zip", "bad.zip", "../up.zip"]
    files = spark.createDataFrame([(n, f"/{n}") for n in [*names, "a.zip"]] + [(None, "/a.zip"), ("a.zip", None)], "name string, url string")
    folder = f"{tmp_path}/landing"

    def run(stop_at=1 << 40):
        return {r.name: (r.status, r.pieces) for r in downloads.fetch_files(files, Remote(tmp_path, stop_at), folder, 1000, tasks=3).collect()}

    other = {"gone.zip": ("missing", 0), "bad.zip": ("failed", 0), "../up.zip": ("failed", 0)}
    assert run(stop_at=2000) == {"a.zip": ("failed", 2), "b.zip": ("fetched", 2), "empty.zip": ("fetched", 1), **other}
    assert sorted(n for n in os.listdir(folder) if n.endswith(".zip")) == ["b.zip", "empty.zip"]
    first = calls(tmp_path)
    assert first.count("size /a.zip") == 1
    assert run() == {"a.zip": ("fetched", 1), "b.zip": ("fetched", 0), "empty.zip": ("fetched", 0), **other}
    assert [c for c in calls(tmp_path) if c.startswith("read")] == ["read /a.zip 2000"]
    assert {n: open(f"{folder}/{n}", "rb").read() for n in FILES} == FILES
    run()
    assert sorted(calls(tmp_path)) == ["size /bad.zip", "size /gone.zip"]


def test_web_requests(monkeypatch):
    class Answer:
        headers = {"Content-Length": "12"}

        def __init__(self, status):
            self.status = status

        def __enter__(self):
            return self

        def __exit__(self, *_):
            pass

        def read(self, n):
            return b"x" * n

    asked = []

    def urlopen(request, timeout):
        asked.append((request.get_method(), request.get_header("Range")))
        if request.full_url.endswith("gone"):
            raise downloads.urllib.error.HTTPError(request.full_url, 404, "", {}, None)
        return Answer(200 if request.full_url.endswith("whole") else 206)

    monkeypatch.setattr(downloads.urllib.request, "urlopen", urlopen)
    web = downloads.WebFiles()
    assert web.size("https://x/a") == 12 and web.size("https://x/gone") is None
    assert web.read("https://x/a", 4, 3) == b"xxx" and asked[-1] == ("GET", "bytes=4-6")
    with pytest.raises(OSError):
        web.read("https://x/whole", 4, 3)
