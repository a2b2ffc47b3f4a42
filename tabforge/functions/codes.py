"""Code helpers: map lookups, ordinal codes, range groups and bins.

Small literal maps are compiled into ``CASE`` expressions, which Catalyst
evaluates inside generated code without a join or a broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def lookup(c, mapping: Mapping, default: Column | None = None) -> Column:
    """Exact, case-sensitive lookup of ``c`` in ``mapping``; unmapped values
    give ``default`` (null unless given), null stays null."""
    c = _c(c)
    expr = None
    for k, v in mapping.items():
        expr = (F.when(c == F.lit(k), F.lit(v)) if expr is None
                else expr.when(c == F.lit(k), F.lit(v)))
    if expr is None:
        return default if default is not None else F.lit(None)
    return expr.otherwise(default) if default is not None else expr


def ordinal_codes(c, levels: Sequence[str], start: int = 0) -> Column:
    """Position of the label in ``levels`` counting from ``start``; unmapped
    labels and null give null."""
    return lookup(c, {lvl: start + i for i, lvl in enumerate(levels)}).cast("int")


def range_groups(c, ranges: Sequence[tuple[int, int]], keep_zero: bool = True) -> Column:
    """Group number (from 1) of the inclusive range holding ``c``; 0 stays 0
    when ``keep_zero``; null and values outside every range give null."""
    c = _c(c)
    expr = F.when(c == 0, F.lit(0)) if keep_zero else None
    for i, (lo, hi) in enumerate(ranges, start=1):
        cond = (c >= lo) & (c <= hi)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def cut(c, edges: Sequence[float], labels: Sequence[str], include_lowest: bool = False) -> Column:
    """Right-closed bins ``(e0, e1], (e1, e2], ...``; values outside give null.
    With ``include_lowest`` the first bin also holds ``e0``.  Repeated edges
    give the lower bin, as the first matching bin wins."""
    c = _c(c)
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        lower = (c >= lo) if (include_lowest and i == 0) else (c > lo)
        cond = lower & (c <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def argmax(arr) -> Column:
    """Zero-based index of the first maximum of an array of numbers."""
    arr = _c(arr)
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def threshold(p, t: float = 0.5) -> Column:
    """1 when the probability is strictly above ``t``, else 0."""
    return (_c(p) > t).cast("int")
