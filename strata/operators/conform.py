"""Schema conformance: select, cast and rename columns in one projection."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.parse import (
    NULL_TOKENS,
    float_text,
    nan_to_null,
    parse_float_text,
    parse_int_text,
    parse_timestamp_text,
    parse_whole_text,
    to_int,
)

# Target kinds understood by ``conform``.
KINDS = ("int", "whole", "float", "timestamp", "string", "text_or_null")


def _convert(src: Column, src_type: T.DataType, kind: str, tokens: Sequence[str]) -> Column:
    is_text = isinstance(src_type, T.StringType)
    if kind == "int":
        if is_text:
            return parse_int_text(src, tokens)
        if isinstance(src_type, (T.DoubleType, T.FloatType)):
            return to_int(src)
        return src.try_cast("int")
    if kind == "whole":
        return parse_whole_text(src) if is_text else _convert(src, src_type, "int", tokens)
    if kind == "float":
        if is_text:
            return parse_float_text(src, tokens)
        return nan_to_null(src.cast("double")).cast("float")
    if kind == "timestamp":
        if is_text:
            return parse_timestamp_text(src, tokens)
        return src.cast("timestamp_ntz")
    if kind == "string":
        return src.cast("string")
    if kind == "text_or_null":
        # Text kept exactly, except the token pandas writes for a missing string.
        text = src.cast("string")
        return F.when(text != F.lit("None"), text)
    raise ValueError(f"unknown kind {kind!r}; expected one of {KINDS}")


def conform(
    df: DataFrame,
    spec: Sequence[tuple[str, str]],
    null_tokens: Sequence[str] = NULL_TOKENS,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Select the columns of ``spec`` in order and cast each to its kind.

    ``spec`` holds ``(name, kind)`` pairs.  Text sources are parsed tolerantly
    (null tokens, NaN and junk give NULL); numeric sources are cast, NaN to NULL.
    A column missing from ``df`` is an error; columns outside ``spec`` are dropped
    unless listed in ``keep``.  Name matching ignores letter case.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    missing = [name for name, _ in spec if name.lower() not in by_lower]
    if missing:
        raise ValueError(f"required columns missing: {missing}")
    out = []
    for name, kind in spec:
        field = by_lower[name.lower()]
        out.append(_convert(F.col(f"`{field.name}`"), field.dataType, kind, null_tokens).alias(name))
    out.extend(F.col(k) for k in keep)
    return df.select(*out)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the columns of ``mapping`` in its order, under their new names."""
    return df.select(*[F.col(f"`{old}`").alias(new) for old, new in mapping.items()])


def value_text(col: Column, data_type: T.DataType, tokens: bool) -> Column:
    """Text rendering of one value, as the landing job writes it.

    Integers as digits, doubles in shortest decimal form, times as
    ``YYYY-MM-DD HH:MM:SS``.  With ``tokens`` a missing number is ``nan``, a
    missing time ``NaT`` and missing text ``None``; without, NULL stays NULL.
    """
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        text = float_text(col)
        missing = "nan"
    elif isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
        missing = "NaT"
    elif isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        text = col.cast("string")
        missing = "nan"
    elif isinstance(data_type, T.DateType):
        text = F.date_format(col, "yyyy-MM-dd")
        missing = "NaT"
    else:
        text = col.cast("string")
        missing = "None"
    return F.coalesce(text, F.lit(missing)) if tokens else text


def stringify(df: DataFrame, tokens: bool = False, exclude: Iterable[str] = ()) -> DataFrame:
    """Every column as text in one ``select``, so files of drifting types can be unioned.

    Columns named in ``exclude`` keep their type.
    """
    skip = set(exclude)
    return df.select(
        *[
            F.col(f"`{f.name}`") if f.name in skip else value_text(F.col(f"`{f.name}`"), f.dataType, tokens).alias(f.name)
            for f in df.schema.fields
        ]
    )
