"""Tolerant parsing of landed values, and the inverse text rendering.

Landed files may carry numbers as text (``'1.0'``), the null tokens written by
pandas (``'nan'``, ``'None'``, ``'NaT'``) and NaN inside float columns.  These
helpers turn all of them into typed values or NULL and never raise, so one bad
cell cannot fail a job under ANSI mode.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Executors may not have this package installed: ship its helpers with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Text that stands for a missing value in landed text files (pandas renderings of
# NaN, None and NaT), compared after trimming.
NULL_TOKENS = ("nan", "NaN", "None", "NaT", "")

# White space removed by ``strip_space``: every character Python's str.isspace()
# accepts (ASCII controls 09-0D and 1C-1F, space, NEL, NBSP and the Unicode
# space separators and line/paragraph separators).
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; inner text is untouched."""
    pattern = f"\\A{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\\z"
    return F.regexp_replace(_col(col), pattern, "")


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; other values are unchanged."""
    c = _col(col)
    return F.when(~F.isnan(c), c)


def to_int(col: Column | str) -> Column:
    """Integer of a numeric value: whole doubles to their integer, fractions cut toward
    zero, NaN and out-of-range values to NULL."""
    c = _col(col)
    return F.when(~F.isnan(c), c.try_cast("int"))


# Characters trimmed around numbers and times (ASCII white space).
_EDGE_SPACE = " \t\n\r\f\x0b"


# Decimal numbers and wall-clock times; a cast alone also takes 5d, 0x1p3, 2023 and offsets.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def _like(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), text)


def _trimmed(col: Column | str, tokens: Iterable[str]) -> Column:
    t = F.btrim(_col(col), F.lit(_EDGE_SPACE))
    extra = [tok for tok in tokens if tok not in NULL_TOKENS]
    return F.when(~t.isin(extra), t) if extra else t


def parse_int_text(col: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Text to int through double, so ``'1.0'`` and ``'1.9'`` give 1; tokens and junk give NULL.

    ``'nan'``, ``'None'``, ``'NaT'`` and junk are no numbers, so the standard tokens need
    no lookup.
    """
    return to_int(_like(_trimmed(col, tokens), _NUMBER).try_cast("double"))


def parse_whole_text(col: Column | str) -> Column:
    """Integer text (white space around it allowed) to int; anything else, such as
    ``'1.5'`` or ``'x'``, gives NULL."""
    t = strip_space(col)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def parse_float_text(col: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Decimal text to float; tokens, NaN and junk give NULL."""
    return nan_to_null(_like(_trimmed(col, tokens), _NUMBER).try_cast("float"))


def parse_timestamp_text(col: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text to a wall-clock timestamp; ``'NaT'`` and junk give NULL."""
    return _like(_trimmed(col, tokens), _TIME).try_cast("timestamp_ntz")


def _repr_doubles(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None or pd.isna(v) else repr(float(v)))


def float_text(col: Column | str) -> Column:
    """Shortest decimal text of a double, written the way Python's ``repr`` writes it.

    Spark renders doubles like Java (``1.0E7``).  Values from 1e-4 to 1e16 are
    rewritten in plain form through an exact decimal of that text (``10000000.0``,
    ``0.0001``); smaller and larger ones keep scientific form with a signed
    two-digit exponent (``1e-05``, ``1.5e+16``).  NaN and infinities become
    ``nan``, ``inf`` and ``-inf``.

    Java may print 17 or more significant digits where fewer suffice, and prints
    subnormals differently; those rare values (only they) are rendered by
    Python's own ``repr`` in an Arrow-batched helper, the others reach it as NULL.
    """
    x = _col(col).cast("double")
    s = x.cast("string")
    magnitude = F.abs(x)
    digit_count = F.length(F.regexp_replace(F.regexp_replace(s, "E.*$", ""), "[^0-9]|^[0.-]+", ""))
    needs_python = ((F.length(s) > 17) & (digit_count >= 17)) | ((magnitude < 2.2250738585072014e-308) & (x != 0))
    python_repr = F.pandas_udf(_repr_doubles, "string")(F.when(needs_python, x))

    def plain(scale: int) -> Column:
        digits = s.try_cast(f"decimal(38,{scale})").cast("string")
        return F.regexp_replace(F.regexp_replace(digits, "0+$", ""), r"\.$", ".0")

    scientific = F.regexp_replace(
        F.regexp_replace(F.regexp_replace(s, r"\.0E", "E"), r"E(-?)(\d)$", "E$10$2"), r"E(\d)", "e+$1"
    )
    scientific = F.regexp_replace(scientific, "E-", "e-")
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .when(needs_python, python_repr)
        .when(~s.contains("E"), s)
        .when((magnitude >= 1) & (magnitude < 1e16), plain(20))
        .when((magnitude >= 1e-4) & (magnitude < 1), plain(25))
        .otherwise(scientific)
    )
