"""Credentials in texts, told from copied examples by who else has them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.sharding import number_as_written
from strata.session import stored

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}"
KINDS = ["assign", "access", "hex", "short"]
#: Matches whose places are added up together.
FOLD = 256
ASSIGN_LENGTH, SHORT_LENGTH, ACCESS_LENGTH = 12, 8, 18


def _spans(text: Column, pattern: str, value_group: int) -> Column:
    """Every leftmost match of ``pattern`` as (start, end, value), counted in code points.

    What lies between the matches has the lengths that their places need.  Adding to an array copies it,
    so matches are taken in blocks: a text with thousands of them copies short arrays only.
    """
    matches = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(done: Column, m: Column) -> Column:
        begin = done["at"] + F.length(m["gap"])
        end = begin + F.coalesce(F.length(m["whole"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), m["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(m["whole"].isNull(), done["found"]).otherwise(F.concat(done["found"], F.array(span))).alias("found"))

    def add_block(done: Column, block: Column) -> Column:
        before = F.struct(done["at"].alias("at"), none.alias("found"))
        return F.aggregate(block, before, add, lambda new: F.struct(new["at"].alias("at"), F.concat(done["blocks"], F.array(new["found"])).alias("blocks")))

    def in_blocks(found: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(found), F.lit(FOLD)), lambda first: F.slice(found, first, FOLD))

    # As an element of an array the matches are found once, not once for each block.
    blocks = F.flatten(F.transform(F.array(matches), in_blocks))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int,value:string>>>").alias("blocks"))
    found = F.aggregate(blocks, start, add_block, lambda done: F.flatten(done["blocks"]))
    return F.when(text.rlike(pattern), found).otherwise(none)


def _of_kind(spans: Column, kind: int, at_least: int, below: int | None = None) -> Column:
    def fits(s: Column) -> Column:
        long_enough = F.length(s["value"]) >= at_least
        return long_enough if below is None else long_enough & (F.length(s["value"]) < below)

    return F.transform(
        F.filter(spans, fits),
        lambda s: F.struct(s["start"], F.lit(kind).alias("kind"), s["end"], F.xxhash64(s["value"]).alias("hash"), F.length(F.regexp_replace(s["value"], "[^0-9]", "")).alias("digits")),
    )


def candidates(text: Column) -> Column:
    """All candidate spans in a text (null: none), by start and kind."""
    text = F.coalesce(text, F.lit(""))
    assigned = _spans(text, ASSIGN, 2)
    found = F.concat(
        _of_kind(assigned, 0, ASSIGN_LENGTH),
        _of_kind(_spans(text, ACCESS, 0), 1, ACCESS_LENGTH),
        _of_kind(_spans(text, HEX, 0), 2, 16),
        _of_kind(assigned, 3, SHORT_LENGTH, ASSIGN_LENGTH),
    )
    return F.array_sort(found)


def shared_values(found: DataFrame, min_owners: int) -> DataFrame:
    """Hashes of values that at least ``min_owners`` owners have: published examples and defaults.

    ``found`` has ``owner``, ``repository`` and ``spans``.  Repeats within a repository, then
    within an owner, are merged first, so a value that is everywhere is counted in steps.
    """
    each = found.select("owner", "repository", F.explode("spans.hash").alias("hash"))
    by_owner = each.distinct().groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    counted = by_owner.groupBy("hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    return counted.where(F.col("owners") >= min_owners)


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", repository_col: str = "doc_id", min_owners: int = 3
) -> DataFrame:
    """Every secret in whole texts, as ``id_col`` and ``secrets``: an array of (start, kind, end, example).

    Assignments with long values, access keys and long hexadecimal strings are always reported.
    ``example`` is true if at least ``min_owners`` owners hold the same value; others look live.
    Short assigned values are reported only if they look live and hold a digit, since only
    ownership tells them from prose.  Null texts count as empty, a null owner as one owner;
    repeated rows give repeated rows and an empty table none.
    """
    candidate_rows = stored(
        docs.select(
            F.col(id_col).alias("id"), F.col(owner_col).alias("owner"), F.col(repository_col).alias("repository"), candidates(F.col(text_col)).alias("spans")
        ),
        "secret-candidates",
    )
    found = number_as_written(candidate_rows, "row")
    shared = stored(shared_values(found, min_owners), "shared-values")
    hits = found.select("row", F.explode("spans.hash").alias("hash")).distinct().join(shared, "hash", "left_semi")
    examples = stored(hits.groupBy("row").agg(F.collect_set("hash").alias("examples")), "examples")
    marked = F.transform(
        "spans",
        lambda s: F.struct(
            s["start"], s["kind"], s["end"], s["digits"], F.coalesce(F.array_contains("examples", s["hash"]), F.lit(False)).alias("example")
        ),
    )
    kept = F.filter(marked, lambda s: (s["kind"] < 3) | (~s["example"] & (s["digits"] > 0)))
    return found.join(examples, "row", "left").select(F.col("id").alias(id_col), kept.alias("secrets"))


def render_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    name = lambda s: reduce(lambda other, i: F.when(s["kind"] == i, KINDS[i]).otherwise(other), range(len(KINDS)), F.lit(None))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")
