"""Secrets in text: known forms, and strings of high entropy.

Three patterns find assigned passwords and tokens, access keys and long hex
strings.  Other candidates are long strings with digits; a window slides over
each, and a string is a secret when the Shannon entropy of some window is high
for its class of characters.  An allow-list keeps well-known harmless forms.

Everything is built from DataFrame functions, with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Each kind's pattern as it is searched, in the order in which kinds are listed.
PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{16,}+",
    # Long strings that mix letters and digits; the entropy of their windows decides.
    "entropy": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+={0,2}",
}
ASSIGNED_CHARS = 12
WINDOW = 20
#: Least entropy in bits of a window, by the characters that the whole string uses.
LIMITS = {"[0-9a-fA-F]+": 3.0, "[a-z0-9]+|[A-Z0-9]+": 3.5, ".+": 3.7}
#: Harmless forms: UUIDs, paths and addresses with words, dates, and placeholders.
ALLOWED = (r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|example|sample|placeholder|xxxx|1234567890"
           r"|^[0-9]{4}-[0-9]{2}-[0-9]{2}|^/?([a-z_-]+/)+[a-z0-9_-]*$|^([a-z]+[_-])+[0-9]*$")


#: Elements of an array that are summed up together, so that long arrays take no longer per element.
PART = 64


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _parts(values: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.greatest(F.ceil(F.size(values) / PART) - 1, F.lit(0)).cast("int")),
                       lambda i: F.slice(values, i * PART + 1, PART))


def running(values: Column, join) -> Column:
    """What ``join`` (a sum or a maximum) makes of the elements before each one, from 0 on, and of all: n + 1 values."""
    zero = F.lit(0).cast("long")
    grow = lambda first, own: F.aggregate(own, F.array(first), lambda s, v: F.concat(s, F.array(join(F.element_at(s, -1), v))))

    def of_parts(parts):
        before = grow(zero, F.transform(parts, lambda p: F.aggregate(p, zero, join)))
        return _once(before, lambda b: F.concat(
            F.flatten(F.transform(parts, lambda p, i: F.slice(grow(F.get(b, i), p), 1, F.size(p)))), F.array(F.element_at(b, -1))))

    return _once(values, lambda v: _once(_parts(v), of_parts))


def _spans(text: Column, kind: str) -> Column:
    """Matches of a kind in order, with start and end in code points.

    The lengths of the matches and of the text between them give their places.
    """
    def place(found):
        gaps = F.transform(F.slice(F.split(text, PATTERNS[kind], -1), 1, F.size(found)), lambda g: F.char_length(g).cast("long"))
        steps = lambda g: F.zip_with(g, found, lambda gap, match: gap + F.char_length(match))
        return _once(gaps, lambda g: _once(running(steps(g), lambda x, y: x + y), lambda at: F.transform(found, lambda match, i: F.struct(
            (F.get(at, i) + F.get(g, i)).alias("start"), F.get(at, i + 1).alias("end"), match.alias("match")))))

    return _once(F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)), place)


def window_entropy(string: Column) -> Column:
    """Highest Shannon entropy in bits of ``WINDOW`` neighbouring characters.

    The counts of the window's characters go along with it, and so does the sum of
    n*log2(n) over them: both change only by the character that enters and the one
    that leaves.
    """
    part = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))

    def slide(codes, size):
        def step(state, i):
            enters, leaves = F.get(codes, i), F.when(i >= WINDOW, F.get(codes, i - WINDOW))
            more = F.get(state["counts"], enters)
            fewer = F.get(state["counts"], leaves) + F.when(enters == leaves, 1).otherwise(0)
            change = part(more + 1) - part(more) + F.coalesce(part(fewer - 1) - part(fewer), F.lit(0.0))
            total = state["sum"] + F.when(leaves.isNotNull() & (enters == leaves), 0.0).otherwise(change)
            counts = F.transform(state["counts"], lambda n, c: n + (c == enters).cast("int") - F.coalesce((c == leaves).cast("int"), F.lit(0)))
            entropy = F.when(i >= WINDOW - 1, F.log2(F.lit(float(WINDOW))) - total / WINDOW).otherwise(0.0)
            return F.struct(counts.alias("counts"), total.alias("sum"), F.greatest(state["best"], entropy).alias("best"))

        start = F.struct(F.array_repeat(F.lit(0), size).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda s: s["best"])

    def of_characters(chars):
        return _once(F.array_distinct(chars), lambda own: _once(
            F.transform(chars, lambda c: (F.array_position(own, c) - 1).cast("int")), lambda codes: slide(codes, F.size(own))))

    return _once(F.split(string, ""), of_characters)


def _limit(string: Column) -> Column:
    out = F.lit(99.0)
    for form, bits in reversed(LIMITS.items()):
        out = F.when(string.rlike(f"^(?:{form})$"), bits).otherwise(out)
    return out


def find(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add ``secrets``: array of (start, end, place, kind), by start and then kind.

    Ends are exclusive and count code points.  Kinds are searched apart, so
    their spans may overlap; an entropy span that is just a known secret is left
    out.  A null or empty text has none; equal rows get equal spans.  A column
    named secrets is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    own = docs.drop("secrets")
    names = {kind: next(n for i in range(len(own.columns) + 1) if (n := f"found_{kind}{i}") not in {c.lower() for c in own.columns}) for kind in PATTERNS}
    value = lambda s: F.char_length(F.regexp_extract(s["match"], PATTERNS["assign"], 1))
    tests = {"assign": lambda s: value(s) >= ASSIGNED_CHARS,
             "entropy": lambda s: ~s["match"].rlike(ALLOWED) & (window_entropy(s["match"]) >= _limit(s["match"]))}
    # ``secret`` is where the secret itself begins; with the end it names a span as one number.
    found = own.withColumns({names[kind]: F.when(F.regexp_like(body, F.lit(PATTERNS[kind])), F.transform(
        F.filter(_spans(body, kind), tests.get(kind, lambda s: F.lit(True))), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), (s["end"] - value(s) if kind == "assign" else s["start"]).alias("secret"))))
        for kind in PATTERNS})
    label = lambda kind: F.transform(F.col(names[kind]), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit(list(PATTERNS).index(kind)).alias("place"), F.lit(kind).alias("kind")))
    none = F.array().cast("array<struct<start:bigint,end:bigint,place:int,kind:string>>")
    number = lambda kind: F.coalesce(F.transform(F.col(names[kind]), lambda s: s["secret"] * (1 << 31) + s["end"]), F.array().cast("array<bigint>"))
    new = F.array_except(number("entropy"), F.concat(*[number(k) for k in PATTERNS if k != "entropy"]))
    extra = F.transform(new, lambda n: F.struct(F.shiftright(n, 31).alias("start"), (n % (1 << 31)).alias("end"),
                                                F.lit(len(PATTERNS) - 1).alias("place"), F.lit("entropy").alias("kind")))
    spans = F.concat(*[F.coalesce(label(k), none) for k in PATTERNS if k != "entropy"], extra)
    return found.select(*own.columns, F.array_sort(spans, lambda a, b: F.when(
        (a["start"] < b["start"]) | (a["start"] == b["start"]) & (a["place"] < b["place"]), -1).otherwise(1)).alias("secrets"))


def redact(docs: DataFrame, *, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; overlapping ones share a mark.  All rows stay."""
    found = find(docs, text=text)
    cut = lambda whole, start, end: F.substring(whole, (start + 1).cast("int"), (end - start).cast("int"))

    def pieces(reached):
        """``reached``: the furthest end before each span.  The text is first cut between parts of the spans, then within them."""
        def part(own, k):
            first, last = k * PART, F.least((k + 1) * PART, F.size("secrets"))
            origin = F.get(reached, first)
            return _once(cut(F.col(text), origin, F.get(reached, last)), lambda near: F.array_join(F.transform(own, lambda s, i: F.when(
                s["start"] >= F.get(reached, first + i),
                F.concat(cut(near, F.get(reached, first + i) - origin, s["start"] - origin), F.lit(mark))).otherwise("")), ""))

        rest = cut(F.col(text), F.element_at(reached, -1), F.char_length(F.col(text)))
        return F.concat(F.array_join(F.transform(_parts(F.col("secrets")), part), ""), rest)

    ends = running(F.transform("secrets", lambda s: s["end"]), lambda x, y: F.greatest(x, y))
    return found.withColumn(text, F.when(F.size("secrets") > 0, _once(ends, pieces)).otherwise(F.col(text))).select(*docs.columns)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spans of secrets in every document, counted by kind."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find(docs)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        joined("secrets").alias("spans"))
