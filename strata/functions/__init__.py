"""Column-level helpers: code maps, tolerant parsing and text rendering.

All of them return ``Column`` expressions built from Spark built-ins, so they
stay inside whole-stage code generation.
"""

from strata.functions.codes import decode
from strata.functions.parse import (
    float_text,
    nan_to_null,
    parse_float_text,
    parse_int_text,
    parse_timestamp_text,
    parse_whole_text,
    strip_space,
    to_int,
)

__all__ = [
    "decode",
    "float_text",
    "nan_to_null",
    "parse_float_text",
    "parse_int_text",
    "parse_timestamp_text",
    "parse_whole_text",
    "strip_space",
    "to_int",
]
