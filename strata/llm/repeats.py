"""Passages that repeat across documents, found by sorting suffixes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.sharding import number_as_written
from strata.llm.suffixes import suffix_order, words_at
from strata.llm.words import MIX
from strata.session import scratch, stored

#: Bytes that decide where a window meets the equal ones of other documents.
GRAM = 16
PIECE = 1 << 18
PLACE_BITS = np.uint64(24)
LAST_ID = (1 << 63) - 1
BYTES_AT_ONCE = 1 << 22
RUNS_AT_ONCE = 1 << 14


def utf8(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def window_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows that share an anchor: first place, number of windows and the anchor's hash.

    A window is ``length`` bytes, and its anchor the run of ``GRAM`` bytes in it with the smallest
    hash, the first of equal ones.  So the anchor depends on the window's bytes alone, and equal windows of any
    documents have equal anchors.
    """
    grams = length - GRAM + 1
    runs = []
    for begin in range(0, len(data) - length + 1, PIECE):
        words = words_at(data[begin : begin + PIECE + length - 1])
        hashes = (words[: -GRAM] * MIX) ^ (words[8 : 8 - GRAM] * np.uint64(0xC2B2AE3D27D4EB4F))
        hashes = (hashes ^ (hashes >> np.uint64(31))) * MIX
        least = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < grams:
            step = min(width, grams - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchors = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
        firsts = np.flatnonzero(np.diff(anchors, prepend=-1))
        runs.append((begin + firsts, np.diff(firsts, append=len(anchors)), hashes[anchors[firsts]].view(np.int64)))
    if not runs:
        return (np.zeros(0, dtype=np.int64),) * 3
    return tuple(np.concatenate(column) for column in zip(*runs))


def _in_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``frames`` with the column ``text`` as bytes, some megabytes of them at a time."""
    for frame in frames:
        data = [utf8(text) for text in frame["text"]]
        part = np.cumsum([len(d) for d in data]) // BYTES_AT_ONCE
        yield from (rows for _, rows in frame.assign(text=data).groupby(part))


def surplus(owner: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """A number from 1 for each run that isn't needed to show that several owners share its anchor, 0 for all others.

    ``owner`` ascends.  The first and the last run of an anchor are enough to show it.
    """
    order = np.argsort(anchor, kind="stable")
    new = np.append(True, np.diff(anchor[order]) != 0)[: len(order)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(order))[: len(first)] - 1
    spare = (owner[order[first]] != owner[order[last]])[np.cumsum(new) - 1]
    spare[first] = spare[last] = False
    numbers = np.zeros(len(order), dtype=np.int32)
    numbers[order[spare]] = np.arange(1, spare.sum() + 1)
    return numbers


def _shared_runs(docs: DataFrame, length: int) -> DataFrame:
    """The ``window_runs`` of every text whose anchor another text holds too.

    Runs move once, to meet those of the same anchor.  Where texts read together already share an anchor,
    only two of its runs go there and the rest are dealt out, so that a line of every text doesn't fill one task.
    """

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _in_parts(frames):
            runs = [window_runs(data, length) for data in frame["text"]]
            start, count, anchor = map(np.concatenate, zip(*runs))
            owner = np.repeat(np.arange(len(frame)), [len(starts) for starts, _, _ in runs])
            row = frame["row"].to_numpy()[owner]
            yield pd.DataFrame({"row": row, "start": start, "count": count, "anchor": anchor, "surplus": surplus(owner, anchor)})

    runs = docs.mapInPandas(batches, "row long, start int, count int, anchor long, surplus int")
    met = Window.partitionBy("anchor", "surplus")
    ends = runs.withColumns({"lo": F.min("row").over(met), "hi": F.max("row").over(met)})
    return ends.where("surplus > 0 or lo < hi").select("row", "start", "count", "anchor")


def _digests(docs: DataFrame, length: int) -> DataFrame:
    """The runs (``starts``, ``counts``, ``anchors``) of ``docs``, each with a hash of the bytes under its windows."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _in_parts(frames):
            held = frame["starts"].map(len).to_numpy()
            same = {column: np.repeat(frame[column].to_numpy(), held) for column in ("row", "doc")}
            start, count, anchor = (np.concatenate(frame[column].to_numpy()) for column in ("starts", "counts", "anchors"))
            digests = [xxhash.xxh64_intdigest(p) for row in zip(frame["text"], frame["starts"], frame["counts"]) for p in _bytes_under(*row, length)]
            yield pd.DataFrame({**same, "start": start, "count": count, "anchor": anchor, "digest": np.array(digests, dtype=np.uint64).view(np.int64)})

    return docs.mapInPandas(batches, "row long, doc long, start int, count int, anchor long, digest long")


def _bytes_under(data: np.ndarray, starts: np.ndarray, counts: np.ndarray, length: int) -> list[bytes]:
    text = data.tobytes()
    return [text[a:b] for a, b in zip(starts.tolist(), (starts + counts + length - 1).tolist())]


def _passages(texts: DataFrame, chosen: DataFrame, length: int, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The ``chosen`` runs with their bytes, each taken from the text of its ``row``.

    They are stored by row first, so that what was shuffled to choose them is gone before the texts move.
    """
    carried = ["start", "count", "anchor", "digest", "first", "near"]
    held = chosen.groupBy("row").agg(F.collect_list(F.struct(*carried)).alias("runs"))
    runs = keep(held.select("row", *[F.col(f"runs.{c}").alias(c) for c in carried]), "chosen")

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _in_parts(frames):
            columns = {column: np.concatenate(frame[column].to_numpy()) for column in carried[1:]}
            passages = [p for row in zip(frame["text"], frame["start"], frame["count"]) for p in _bytes_under(*row, length)]
            yield pd.DataFrame({**columns, "passage": passages})

    schema = "count int, anchor long, digest long, first long, near long, passage binary"
    return texts.select("row", "text").join(runs, "row").mapInPandas(batches, schema)


def first_holders(frame: pd.DataFrame, length: int) -> pd.DataFrame:
    """The first document that holds each window of some passages (``anchor``, ``digest``, ``count``, ``passage``, ``first``).

    A passage gets one row for each such document, whose bits in ``windows`` mark its windows.
    """
    sizes, counts = frame["passage"].map(len).to_numpy(), frame["count"].to_numpy()
    data = np.frombuffer(b"".join(frame["passage"]), np.uint8)
    owner = np.repeat(np.arange(len(frame)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = (np.cumsum(sizes) - sizes)[owner] + offset
    order, new = suffix_order(data, starts, length)
    window = np.empty(len(data), dtype=np.int64)
    window[starts] = np.arange(len(starts))
    order = window[order]
    holders = np.minimum.reduceat(frame["first"].to_numpy()[owner[order]], np.flatnonzero(new))
    first = np.empty(len(order), dtype=np.int64)
    first[order] = holders[np.cumsum(new) - 1]
    order = np.lexsort((first, owner))
    owner, first, bits = owner[order], first[order], np.int64(1) << offset[order]
    bounds = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(first, prepend=-1) != 0))
    found = frame[["anchor", "digest"]].iloc[owner[bounds]]
    return found.assign(first=first[bounds], windows=np.bitwise_or.reduceat(bits, bounds))


def _holders(texts: DataFrame, found: DataFrame, length: int, crowd: int, rows_per_task: int, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The ``first_holders`` of all passages, by what else shares their anchor.

    Windows of other anchors can't be equal.  A passage alone has one first holder for all its
    windows, so its bytes aren't needed.  Others are fetched from one text that holds them.  Passages of one
    anchor are sorted together, unless there are more than ``crowd``: such windows
    are grouped by their bytes instead, which no task has to hold together.
    """
    key = ["anchor", "digest"]
    place = [F.min("row").alias("row"), F.min_by("start", "row").alias("start")]
    merged = keep(found.groupBy(*key).agg(F.min("doc").alias("first"), F.max("count").alias("count"), *place), "merged")
    near = keep(merged.groupBy("anchor").agg(F.count(F.lit(1)).alias("near")).where("near > 1"), "shared-anchors")
    alone = merged.join(near, "anchor", "left_anti").select(*key, "first", F.expr("shiftleft(1L, `count`) - 1").alias("windows"))
    known = keep(_passages(texts, merged.join(near, "anchor"), length, keep), "passages")

    few = known.where(F.col("near") <= crowd)
    tasks = ceil((near.where(F.col("near") <= crowd).agg(F.sum("near")).first()[0] or 1) / rows_per_task)

    def sort(frame: pd.DataFrame) -> pd.DataFrame:
        return first_holders(frame, length)

    dealt = few.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks)).alias("task"))
    sorted_ones = dealt.applyInPandas(sort, "anchor long, digest long, first long, windows long")

    places = F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("at")
    crowded = known.where(F.col("near") > crowd).select(*key, "first", "passage", places)
    windows = crowded.select(*key, "first", "at", F.substring("passage", F.col("at") + 1, F.lit(length)).alias("window"))
    holders = windows.groupBy("window").agg(F.min("first").alias("holder"))
    bit = F.expr("shiftleft(1L, at)")
    grouped = windows.drop("first").join(holders, "window").groupBy(*key, F.col("holder").alias("first")).agg(F.bit_or(bit).alias("windows"))
    return alone.unionByName(sorted_ones).unionByName(grouped)


def cut(text: str | None, starts: np.ndarray | None, windows: np.ndarray | None, length: int) -> tuple[bytes, list[dict[str, int]]]:
    """What is left of a text's bytes without its repeated windows, and the spans that they covered.

    The bits of ``windows`` mark those that begin at each of ``starts`` and the places after it.
    """
    data = utf8(text)
    if starts is None:
        return data.tobytes(), []
    edges = np.zeros(len(data) + 1, dtype=np.int64)
    for begin in range(0, len(starts), RUNS_AT_ONCE):
        part = slice(begin, begin + RUNS_AT_ONCE)
        run, at = np.nonzero(windows[part, None] >> np.arange(63) & 1)
        np.add.at(edges, starts[part][run] + at, 1)
        np.add.at(edges, starts[part][run] + at + length, -1)
    covered = np.cumsum(edges) > 0
    borders = np.flatnonzero(np.diff(covered, prepend=False)).tolist()
    return data[~covered[:-1]].tobytes(), [{"start": a, "end": b} for a, b in zip(borders[::2], borders[1::2])]


def cut_repeats(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", crowd: int = 4096, rows_per_task: int = 1 << 16
) -> DataFrame:
    """Texts without the passages that a document with a smaller id holds too.

    Each byte goes that lies in a string of ``length`` bytes (at least 24, at most 78) which also
    starts in a document with a smaller id.  Returns ``id_col``, ``kept`` (the bytes left) and
    ``repeats`` (an array of (start, end), in bytes of the UTF-8 text).

    Texts are judged whole and as they came; matches never cross documents.  Null texts are empty,
    rows that share an id don't repeat each other, null ids come last, and an empty table gives no
    rows.  Ids are whole numbers.

    Equal windows have equal anchors.  First only anchors meet, to drop those of one text.  The
    passages around shared anchors then meet as hashes.  Only where they differ are their bytes
    fetched, once for each passage, and sorted as suffixes.  So unique text moves as one hash
    in about 18 bytes, and copies of a text as two.
    """
    spark = docs.sparkSession
    if not 24 <= length <= 62 + GRAM:
        raise ValueError("length must be from 24 to 78")
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("doc")
    texts = number_as_written(docs.select(F.col(id_col).alias("id"), doc, F.col(text_col).alias("text")), "row")
    with scratch(spark, "repeats") as keep:
        with scratch(spark, "runs") as keep_runs:
            shared = _shared_runs(texts.select("row", "text"), length).groupBy("row").agg(F.collect_list(F.struct("start", "count", "anchor")).alias("runs"))
            runs = keep_runs(shared.select("row", *[F.col(f"runs.{c}").alias(f"{c}s") for c in ("start", "count", "anchor")]), "runs")
            found = keep(_digests(texts.join(runs, "row").select("row", "doc", "text", "starts", "counts", "anchors"), length), "found")
        with scratch(spark, "passages") as keep_passages:
            holders = keep(_holders(texts, found, length, crowd, rows_per_task, keep_passages), "holders")
        repeated = found.drop("count").join(holders, ["anchor", "digest"]).where(F.col("first") < F.col("doc"))
        gone = repeated.groupBy("row").agg(F.collect_list(F.struct("start", "windows")).alias("gone"))
        gone = stored(gone.select("row", F.col("gone.start").alias("starts"), F.col("gone.windows").alias("windows")), "repeated-windows")

    @F.pandas_udf("kept binary, repeats array<struct<start:int,end:int>>")
    def left(frames: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in frames:
            yield pd.DataFrame([cut(*row, length) for row in zip(*columns)], columns=["kept", "repeats"])

    return texts.join(gone, "row", "left").select(F.col("id").alias(id_col), left("text", "starts", "windows").alias("cut")).select(id_col, "cut.*")
