"""Code-to-label maps as plain ``CASE WHEN`` expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode(col: Column | str, mapping: Mapping, default: str = "Blank") -> Column:
    """Label of a code: ``mapping[code]`` when present, else ``default``.

    The comparison is exact (case-sensitive for text), and a NULL code falls to
    the default like any unmapped value.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, label in mapping.items():
        cond = c == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
