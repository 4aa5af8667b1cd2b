"""What each filter of a chain removes, in whatever order the filters run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import WORD

COUNTS = ["rows", "good", "toxic"]
AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def short(text: Column, words: int) -> Column:
    """Whether a text has fewer than ``words`` words."""
    return F.size(_words(text)) < words


def repetitive(text: Column, percent: int) -> Column:
    """Whether fewer than ``percent`` of a text's words are distinct; a text without words isn't repetitive."""
    return 100 * F.size(F.array_distinct(_words(text))) < percent * F.size(_words(text))


def shouting(text: Column, percent: int) -> Column:
    """Whether more than ``percent`` of a text's characters are A-Z."""
    return 100 * (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))) > percent * F.length(text)


def subset_states(fails: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """What survives each subset of the filters, as (subset, count): subsets and ``fails`` are bit masks.

    Subsets are walked in Gray-code order, so that each step switches one filter.  Every cell of
    documents with the same failures keeps a counter of the active filters that it fails; only cells
    whose counter leaves or reaches zero change the running survivors.
    """
    active = np.zeros(len(fails), dtype=np.int64)
    survivors = counts.sum(axis=0)
    states = np.zeros((1 << filters, counts.shape[1]), dtype=np.int64)
    states[0] = survivors
    subset = 0
    for step in range(1, 1 << filters):
        switched = (step & -step).bit_length() - 1
        subset ^= 1 << switched
        failing = (fails >> switched & 1).astype(bool)
        if subset >> switched & 1:
            survivors = survivors - counts[failing & (active == 0)].sum(axis=0)
            active[failing] += 1
        else:
            active[failing] -= 1
            survivors = survivors + counts[failing & (active == 0)].sum(axis=0)
        states[subset] = survivors
    return states


def audit_part(cells: pd.DataFrame, names: Sequence[str]) -> pd.DataFrame:
    """Every step of every order of the filters ``names`` over one part's ``cells`` (``part``, ``fails`` and counts)."""
    fails, counts = cells["fails"].to_numpy(), cells[COUNTS].to_numpy()
    states = subset_states(fails, counts, len(names))
    failing = [int(counts[(fails >> i & 1) == 1, 0].sum()) for i in range(len(names))]
    only = [int(counts[fails == 1 << i, 0].sum()) for i in range(len(names))]
    rows, removed_by = [], [0] * len(names)
    for order in permutations(range(len(names))):
        label, subset = "".join(names[i] for i in order), 0
        for step, i in enumerate(order, 1):
            lost = states[subset] - states[subset | 1 << i]
            subset |= 1 << i
            removed_by[i] += int(lost[0])
            rows.append((label, step, states[subset][0], lost[0], failing[i] - lost[0], only[i], lost[1], lost[2], i))
    steps = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "filter"])
    return steps.assign(part=cells["part"].iloc[0], shapley=steps["filter"].map(dict(enumerate(removed_by)))).drop(columns="filter")


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    labels: DataFrame,
    copies: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "source",
) -> DataFrame:
    """What every filter removes at every step of every order, for each value of ``part_col``.

    ``filters`` maps one-letter names to conditions on the column ``text`` under which a document
    fails; nulls count as false.  ``copies`` names one more filter, which fails a document if one with
    a smaller id has the same text, in any part.  Filters run in all orders of their names.

    Each row has ``part``, ``filter_order``, ``step`` (from 1) and, for the filter at that step: ``kept``
    after it, ``removed`` by it, ``redundant`` (fail it, but were removed before), ``unique_fails`` (fail
    it alone), ``good_lost`` and ``toxic_lost`` (removed, and labelled so in ``labels``) and ``shapley``
    (removed by it, summed over all orders).

    Null texts count as empty and null parts as ''.  Rows that share an id don't make each other
    copies, and a null id is larger than any other.  An empty table gives no rows.

    Documents shrink to counts per set of failed filters before they move, apart from a digest and
    an id for finding copies; so a text with any number of copies is one row per task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = [*filters, *([copies] if copies else [])]
    bits = [F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(filters.values())]
    seen = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), text.alias("text"))
    marked = seen.select("id", "part", F.sha2("text", 256).alias("digest"), sum(bits, F.lit(0)).alias("fails"))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("is_good"), F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("is_toxic")
    )
    marked = marked.join(marks, "id", "left")
    good, toxic = (F.count_if(F.coalesce(F.col(c), F.lit(False))) for c in ("is_good", "is_toxic"))
    cell = ["part", "fails"]
    if copies:
        # all documents of a text but those with its smallest id are copies: count all, then take back the firsts
        same = marked.groupBy("digest", "id", *cell).agg(F.count(F.lit(1)).alias("rows"), good.alias("good"), toxic.alias("toxic"))
        of_id = same.groupBy("digest", "id").agg(F.collect_list(F.struct(*cell, *COUNTS)).alias("cells"))
        first = of_id.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "cells")).alias("first"))
        firsts = first.select(F.explode("first.cells").alias("cell")).select("cell.*")
        as_copies = [F.col("part"), F.col("fails").bitwiseOR(F.lit(1 << len(filters))).alias("fails")]
        taken_back = firsts.select(*as_copies, *[(-F.col(c)).alias(c) for c in COUNTS])
        counted = same.select(*as_copies, *COUNTS).unionByName(taken_back).unionByName(firsts)
    else:
        counted = marked.groupBy(*cell).agg(F.count(F.lit(1)).alias("rows"), good.alias("good"), toxic.alias("toxic"))
    cells = counted.groupBy(*cell).agg(*[F.sum(c).alias(c) for c in COUNTS])

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        return audit_part(part, names)

    return cells.groupBy("part").applyInPandas(audit, AUDIT)
