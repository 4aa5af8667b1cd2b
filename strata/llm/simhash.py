"""Near-duplicate documents by SimHash fingerprints and ball hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.sharding import numbered
from strata.llm.words import lower_words
from strata.session import stored

BLOCK = 8192
SEED = 42


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    A bit is set if it is set in over half the hashes (XXH64) of the text's shingles,
    repeats included.  A text shorter than a shingle is one shingle; a text without
    words has fingerprint zero.
    """
    words = lower_words(text)
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    hashes = (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED) for i in range(count))
    ones = np.zeros(64, dtype=np.int64)
    while block := list(islice(hashes, BLOCK)):
        ones += np.unpackbits(np.array(block, dtype=">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The SimHash of a text column, computed in Arrow batches."""

    @F.pandas_udf("long")
    def batches(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in series:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return batches(text)


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` holds distinct fingerprints as ``fp`` with a number ``rep`` each.  Every
    fingerprint emits all variants within half of ``max_bits``; two that are close enough
    share a variant.  So few fingerprints lie that near to one variant that no group is
    large (65 for 2 bits), and each links to the group's smallest ``rep`` instead of to
    every other one.
    """
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4: each side covers half of it")
    flips = [0]
    for _ in range(max_bits // 2):
        flips = sorted({f ^ (1 << bit) for f in flips for bit in range(64)} | set(flips))
    masks = F.array(*[F.lit(f - (1 << 64) if f >> 63 else f) for f in flips])
    near = prints.select("rep", "fp", F.explode(masks).alias("mask")).select(
        "rep", "fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("variant")
    )
    first = F.min(F.struct("rep", "fp")).over(Window.partitionBy("variant"))
    return (
        near.withColumn("first", first)
        .where("rep <> first.rep")
        .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("first.fp"))) <= max_bits)
        .select(F.col("rep").alias("a"), F.col("first.rep").alias("b"))
    )


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Each document's fingerprint and group, as (``id_col``, ``fingerprint``, ``component_id``).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and a
    group is all that links reach, named by its smallest id.  Equal fingerprints, those
    of null and empty texts too, are joined before links are sought, so a text with any
    number of copies costs one row.  Repeated rows give repeated rows; an empty table
    gives none.
    """
    marked = stored(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")), "simhash")
    prints = stored(marked.groupBy("fp").agg(F.min("id").alias("rep")), "fingerprints")
    groups = connected_components(close_pairs(prints.where("rep is not null"), max_bits))
    of_print = stored(
        prints.join(groups, prints["rep"] == groups["node"], "left").select(
            "fp", F.coalesce("component", "rep").alias("component_id")
        ),
        "groups",
    )
    return marked.join(of_print, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``docs`` with one document of each SimHash group: the one with the smallest id.

    All columns are kept.  Each row counts by itself, so null and repeated ids do no harm; a row
    without an id stays only if its group has no other.

    Texts are read where they lie: rows are known by their number, and only the numbers of those
    to drop, which are few, meet the documents again.
    """
    rows = numbered(docs)
    keys = rows.select("number", F.col(f"document.{id_col}").alias("id"), F.col(f"document.{text_col}").alias("text"))
    groups = simhash_groups(keys, "number", "text", shingle_words, max_bits)
    placed = stored(keys.select("number", "id").join(groups.select("number", "component_id"), "number"), "placed")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "number")).alias("first")
    firsts = placed.groupBy("component_id").agg(first, F.count(F.lit(1)).alias("rows")).where("rows > 1")
    copies = placed.join(firsts, "component_id").where(F.col("number") != F.col("first.number")).select("number")
    return rows.join(stored(copies, "copies"), "number", "left_anti").select("document.*")
