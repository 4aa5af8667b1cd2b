"""Near-duplicate vectors by counting collisions on sorted projections."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.session import stored

PROJECTIONS = 16
WINDOW = 1.5
BLOCK = 2048
#: How long vectors must stay, by root mean square, when the mean is taken off.
LEAST_LENGTH = 0.6


def directions(dimension: int, count: int) -> np.ndarray:
    """``count`` fixed random unit vectors, the same in every task."""
    lines = np.random.default_rng(dimension).normal(size=(count, dimension))
    return lines / np.linalg.norm(lines, axis=1, keepdims=True)


def calibrated_count(recall: float) -> int:
    """How many of the projections' windows a pair must share to be verified.

    A pair at the threshold falls within ``WINDOW`` standard deviations of its distance on
    each projection with a known chance; the count is the largest that keeps ``recall`` of them.
    """
    inside = erf(WINDOW / sqrt(2))
    lost = 0.0
    for count in range(PROJECTIONS + 1):
        lost += comb(PROJECTIONS, count) * inside**count * (1 - inside) ** (PROJECTIONS - count)
        if lost > 1 - recall:
            return count
    return PROJECTIONS


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _means(rows: DataFrame) -> DataFrame:
    """The mean of the unit vectors of each length, rounded so that the order of adding hardly matters."""

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, vectors in frame["vector"].groupby(frame["vector"].map(len)):
                total = _units(vectors).sum(axis=0)
                yield pd.DataFrame({"size": size, "place": range(size), "total": total, "vectors": len(vectors)})

    places = rows.select("vector").mapInPandas(sums, "size int, place int, total double, vectors long")
    means = places.groupBy("size", "place").agg(F.round(F.sum("total") / F.sum("vectors"), 3).alias("mean"))
    listed = means.groupBy("size").agg(F.array_sort(F.collect_list(F.struct("place", "mean"))).alias("means"))
    return listed.select("size", F.col("means.mean").alias("mean"))


def _offset(mean: np.ndarray) -> np.ndarray:
    """As much of the mean of unit vectors as can be taken off them without bringing them too near to zero.

    Closer to zero, linked vectors would point along different directions.
    """
    length = np.linalg.norm(mean)
    left = sqrt(max(0.0, length**2 - 1 + LEAST_LENGTH**2))
    return mean * (1 - left / length) if length else mean


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.vstack(vectors.to_numpy()).astype(float)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _deal(rows: DataFrame, count: int, near: int) -> DataFrame:
    """Each vector with the ``near`` directions it points along most, seen from the mean."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part in frame.groupby("size"):
                along = (_units(part["vector"]) - _offset(part["mean"].iloc[0])) @ directions(size, ceil(count / 2)).T
                most = np.argsort(-np.hstack([along, -along]), axis=1)[:, :near]
                yield part.drop(columns="mean").assign(directions=list(most.astype(np.int32)))

    sized = rows.withColumn("size", F.size("vector")).join(stored(_means(rows), "means"), "size")
    return sized.select("id", "copies", "vector", "size", "mean").mapInPandas(
        batches, "id long, copies long, vector array<double>, size int, directions array<int>"
    )


def _links_in_tile(frame: pd.DataFrame, direction: int, low: int, high: int, threshold: float, need: int) -> Iterator[tuple[int, int | None, int]]:
    """(id, null, links) for each linked vector, and (id, other, 0) for links that connect what is linked.

    The tile pairs the vectors of the parts ``low`` and ``high`` of ``direction``, which may be the same.
    A pair that shares several directions counts in the first of them.
    """
    vectors, shares = _units(frame["vector"]), np.vstack(frame["directions"].to_numpy())
    ids, copies, part = (frame[column].to_numpy() for column in ("id", "copies", "part"))
    asking, asked = np.flatnonzero(part == low), np.flatnonzero(part == high)
    lines = directions(vectors.shape[1], PROJECTIONS)
    reach = WINDOW * sqrt((2 - 2 * threshold) / vectors.shape[1])
    along, centres = vectors[asked] @ lines.T, vectors[asking] @ lines.T
    order = np.argsort(along, axis=0)
    windows = []
    for line in range(PROJECTIONS):
        ranked = along[order[:, line], line]
        windows.append((np.searchsorted(ranked, centres[:, line] - reach), np.searchsorted(ranked, centres[:, line] + reach, "right")))
    links, group = np.zeros(len(frame), dtype=np.int64), {}
    for q, query in enumerate(asking):
        shared = np.zeros(len(asked), dtype=np.uint8)
        for line, (start, end) in enumerate(windows):
            shared[order[start[q] : end[q], line]] += 1
        close = asked[shared >= need]
        close = close[close > query] if low == high else close
        close = close[(vectors[close] @ vectors[query] >= threshold) & (ids[close] != ids[query])]
        common = np.isin(shares[close], shares[query])
        close = close[np.where(common, shares[close], direction).min(axis=1) == direction]
        if len(close):
            links[query] += copies[close].sum()
            links[close] += copies[query]
            yield from _spanning(ids[query], ids[close], group)
    for linked in np.flatnonzero(links):
        yield ids[linked], None, links[linked]


def _spanning(one: int, others: np.ndarray, group: dict[int, int]) -> Iterator[tuple[int, int, int]]:
    """Links between ``one`` and those of ``others`` that ``group`` doesn't connect to it yet."""

    def root(node: int) -> int:
        while (above := group.setdefault(node, node)) != node:
            group[node] = node = group[above]
        return node

    for other in others.tolist():
        a, b = root(int(one)), root(other)
        if a != b:
            group[max(a, b)] = min(a, b)
            yield one, other, 0


def link_vectors(
    rows: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding", near: int = 6, recall: float = 0.995
) -> DataFrame:
    """Each vector's number of links and its component, by cosine of at least ``threshold``.

    Returns ``id_col``, ``n_links`` (other vectors linked directly) and ``component_id`` (the
    smallest id reachable by links).  Vectors that are null or zero, or hold null or non-finite
    components, link with nothing, and vectors of different lengths never link.  Repeated rows
    each get their row; an empty table gives none.

    Equal vectors are merged first.  Every other one is dealt to the ``near`` directions it
    points along most, seen from the mean of all, so that vectors with a common part spread
    too.  Two vectors meet in the first direction they share, and a link found there counts for both.
    Windows around each vector on sorted projections count collisions, and pairs with enough are
    verified in double precision.  A direction with many vectors is cut into parts of bounded
    size, and each two parts are a group of their own.  Pairs never leave it: it returns counts, and only as
    many links as connect its vectors.
    """
    all_rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    valid = all_rows.where(usable(F.col("vector")))
    unique = stored(valid.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    count = max(4 * near, round(2 * unique.count() ** 0.5))
    dealt = stored(_deal(unique, count, near), "dealt")
    key = ["size", "direction"]
    sizes = dealt.select("size", F.explode("directions").alias("direction")).groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    placed = dealt.withColumn("direction", F.explode("directions")).join(stored(sizes, "directions"), key)
    parted = placed.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    paired = parted.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tiles = paired.groupBy(*key, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    need = calibrated_count(recall)

    def tile(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(list(_links_in_tile(frame, *key[1:], threshold, need)), columns=["id", "other", "links"]).astype({"other": "Int64"})

    found = stored(tiles.applyInPandas(tile, "id long, other long, links long"), "tile-links")
    links = found.where("other is null").groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("other is not null").select("id", "other"))
    merged = unique.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    known = stored(
        merged.select(
            F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
        ),
        "vector-links",
    )
    return all_rows.join(known, F.col("vector") == F.col("same"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
