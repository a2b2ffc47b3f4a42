"""Text helpers: names, identifiers, amounts and indicator values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_ascii_digits(c: ColumnOrName) -> Column:
    """True when the text is one or more ASCII digits and nothing else.

    ``\\A`` and ``\\z`` anchor the whole text, so a trailing newline fails.
    """
    return _c(c).rlike(r"\A[0-9]+\z")


def title_case(c: ColumnOrName) -> Column:
    """Title case: a letter is upper-cased at the start of the text or after a
    non-letter, every other letter is lower-cased (``O'NEIL-SMITH 3RD`` gives
    ``O'Neil-Smith 3Rd``).

    Spark's ``initcap`` only starts words after white space, so the text is cut
    into runs of letters and non-letters and each letter run is capitalised.
    """
    runs = F.regexp_extract_all(_c(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"\A\p{L}"),
                         F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r))
    return F.when(_c(c).isNotNull(), F.array_join(cased, ""))


def normalize_ein(c: ColumnOrName, width: int = 9) -> Column:
    """Employer id as text: all-ASCII-digit values whose integer value is not
    zero, left-padded with zeros to ``width``; longer values stay as they are.
    Anything else (null, dashed, blank, spaced, zero) gives null."""
    c = _c(c)
    padded = F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)
    return F.when(is_ascii_digits(c) & c.rlike("[1-9]"), padded)


def to_amount(c: ColumnOrName) -> Column:
    """Whole amount: an optional ``-`` and ASCII digits as a 64-bit integer;
    other text (``12.5``, ``X``, empty) and absent values give null."""
    c = _c(c)
    return F.when(c.rlike(r"\A-?[0-9]+\z"), c.try_cast("bigint"))


def bad_amount(c: ColumnOrName) -> Column:
    """True when an amount leaf is present but is not a whole number."""
    c = _c(c)
    return c.isNotNull() & to_amount(c).isNull()


def yes_no(c: ColumnOrName) -> Column:
    """Indicator text: ``true``/``1`` give ``Yes``, ``false``/``0`` give ``No``,
    everything else null.  Case-sensitive, untrimmed."""
    c = _c(c)
    return (F.when(c.isin("true", "1"), F.lit("Yes"))
            .when(c.isin("false", "0"), F.lit("No")))


def first_match(c: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """First capture of ``pattern``; null when nothing matches (Spark's
    ``regexp_extract`` would give an empty string)."""
    c = _c(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def file_id(path: ColumnOrName) -> Column:
    """Base name of a path cut at its first ``_`` (``a/123_public.xml`` -> ``123``)."""
    base = F.substring_index(_c(path), "/", -1)
    return F.substring_index(base, "_", 1)


def blank_to_null(c: ColumnOrName) -> Column:
    """Empty or all-white-space text becomes null (tabs included)."""
    c = _c(c)
    return F.when(~c.rlike(r"\A\s*\z"), c)


def contains_flag(c: ColumnOrName, text: str) -> Column:
    """1 when the text contains ``text`` (case-sensitive), else 0; null gives 0."""
    return F.coalesce(_c(c).contains(text).cast("int"), F.lit(0))


def flag(predicate: Column) -> Column:
    """1 when the predicate holds, else 0 (null gives 0)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def to_load_text(c: ColumnOrName) -> Column:
    """Text for a loader that binds strings: null becomes the empty string."""
    return F.coalesce(_c(c).cast("string"), F.lit(""))


def first_present(a: ColumnOrName, b: ColumnOrName) -> Column:
    """The first value, falling back to the second when it is absent."""
    return F.coalesce(_c(a), _c(b))


def add_nullable(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Sum of two values, or whichever is present; null only if both are."""
    a, b = _c(a), _c(b)
    return F.coalesce(a + b, a, b)


def substitute(c: ColumnOrName, pattern: str, replacement: str) -> Column:
    """Regular-expression replacement; ``$1`` refers to the first group
    (e.g. pull a bracketed year out of a title)."""
    return F.regexp_replace(_c(c), pattern, replacement)


def format_key(template: str, *cols: ColumnOrName) -> Column:
    """Builds URLs and member names from a ``%s`` template."""
    return F.format_string(template, *[_c(c) for c in cols])


def apply_cleaners(df, cleaners: dict):
    """Per-column cleaning: ``{column: Column -> Column}`` in one projection."""
    return df.withColumns({name: fn(F.col(name)) for name, fn in cleaners.items()})
