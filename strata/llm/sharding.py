"""Shards of equal bytes by histogram sort."""

from __future__ import annotations

from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import stored

KEY_BITS = 62
FIRST_BITS = 12
MORE_BITS = 8


def _hash31(column: Column, seed: int) -> Column:
    return F.xxhash64(column, F.lit(seed)).bitwiseAND(F.lit((1 << 31) - 1))


def sort_key(group: Column, row_id: Column) -> Column:
    """A 62-bit number that sorts equal groups together, and the rows of each by a hash of their id."""
    return F.shiftleft(_hash31(group, 0), 31).bitwiseOR(_hash31(row_id, 1))


def _bytes_by_prefix(keyed: DataFrame, bits: int, step: int, parents: set[int]) -> dict[int, list[tuple[int, int]]]:
    """Exact bytes of each key prefix of ``bits`` bits, below the ``parents`` that are ``step`` bits shorter."""
    inside = keyed.where(F.shiftright("key", KEY_BITS - bits + step).isin(sorted(parents)))
    counted = inside.groupBy(F.shiftright("key", KEY_BITS - bits).alias("prefix")).agg(F.sum("bytes"))
    sums: dict[int, list[tuple[int, int]]] = {}
    for prefix, size in sorted(map(tuple, counted.collect())):
        sums.setdefault(prefix >> step, []).append((prefix, size))
    return sums


def splitters(keyed: DataFrame, shards: int, tolerance: float = 0.001) -> list[int]:
    """Keys that part ``keyed`` (``key``, ``bytes``) into ``shards`` ranges of equal bytes.

    A range ends before its splitter, and the next one starts there.  Each round counts the
    exact bytes below candidate keys in one pass over all partitions, then probes more finely
    around the boundaries that are still off by more than ``tolerance`` of a shard.  A round
    brings at most 4096 sums, or 256 for each open boundary, to the driver.
    """
    total = keyed.agg(F.sum("bytes")).first()[0]
    if not total:
        return [0] * (shards - 1)
    cuts = [0] * (shards - 1)
    open_at = {i: (0, 0) for i in range(shards - 1)}  # boundary: the prefix it lies in, and the bytes before that
    bits = 0
    while open_at:
        step = min(MORE_BITS if bits else FIRST_BITS, KEY_BITS - bits)
        bits += step
        sums = _bytes_by_prefix(keyed, bits, step, {parent for parent, _ in open_at.values()})
        for i, (parent, below) in list(open_at.items()):
            wanted = total * (i + 1) / shards
            for prefix, size in sums[parent]:
                if below + size >= wanted:
                    break
                below += size
            before, after = wanted - below, below + size - wanted
            if min(before, after) <= tolerance * total / shards or bits == KEY_BITS:
                cuts[i] = (prefix + (after < before)) << (KEY_BITS - bits)
                del open_at[i]
            else:
                open_at[i] = (prefix, below)
    return cuts


def number_as_written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with their number from 0 as ``name``, in the order in which their Parquet files hold them.

    Rows that don't come straight from files are written first.
    """
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    try:
        placed = rows.select("*", *place)
    except AnalysisException:
        placed = stored(rows, "written").select("*", *place)
    before = F.sum("rows").over(Window.orderBy("_file")) - F.col("rows")
    starts = stored(placed.groupBy("_file").agg(F.count(F.lit(1)).alias("rows")).select("_file", before.alias("_start")), "file-starts")
    return placed.join(F.broadcast(starts), "_file").withColumn(name, F.col("_start") + F.col("_row")).drop("_file", "_row", "_start")


def numbered(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as the struct ``document``, whatever their columns are called, each with a ``number`` of its own."""
    return number_as_written(docs.select(F.struct("*").alias("document")), "number")


def shard_by_bytes(
    rows: DataFrame,
    shards: int,
    size: Column,
    id_col: str = "doc_id",
    group_col: str = "text",
    piece_bytes: int = 256 << 20,
    order_col: str | None = None,
) -> DataFrame:
    """``rows`` with their ``shard`` (from 0) and ``slot`` (from 0 in each shard, without gaps).

    Rows sort by a hash of ``group_col``, then of ``id_col``, and each shard takes a range of
    that order with nearly the same sum of ``size``.  So equal groups lie together, yet a group
    of any size may run over several shards; only rows equal in both columns can't be parted.
    Nulls are a group like any other.  Columns named shard or slot are replaced, and an empty
    table gives no rows.

    Slots follow that order too, or ``order_col`` if given: the rows' numbers from 0.

    The rows move once.  A shard above ``piece_bytes`` is dealt to several tasks by id, or by
    ranges of ``order_col``, whose slots follow each other.
    """
    key = sort_key(F.col(group_col), F.col(id_col))
    spread = F.col(order_col).cast("long") if order_col else _hash31(F.col(id_col), 2)
    keyed = stored(rows.select(key.alias("key"), size.cast("long").alias("bytes"), spread.alias("spread")), "shard-keys")
    cuts = splitters(keyed, shards)
    held, number = keyed.agg(F.sum("bytes"), F.count(F.lit(1))).first()
    pieces = max(1, ceil((held or 0) / shards / piece_bytes))
    piece = F.floor(F.col("spread") * pieces / max(1, number)) if order_col else F.pmod("spread", F.lit(pieces))

    def place(df: DataFrame) -> DataFrame:
        passed = F.filter(F.lit(cuts).cast("array<bigint>"), lambda cut: cut <= F.col("key"))
        return df.withColumns({"shard": F.size(passed), "piece": piece})

    order = Window.partitionBy("shard").orderBy("piece")
    starts = (
        place(keyed)
        .groupBy("shard", "piece")
        .count()
        .select("shard", "piece", (F.sum("count").over(order) - F.col("count")).alias("start"))
    )
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")])
    dealt = place(rows.select(row.alias("row"), key.alias("key"), spread.alias("spread")))
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy(*(["spread"] if order_col else ["key", f"row.{id_col}"])))
    return (
        dealt.withColumn("slot", within.cast("long") - 1)
        .join(F.broadcast(stored(starts, "shard-starts")), ["shard", "piece"])
        .select("row.*", "shard", (F.col("slot") + F.col("start")).alias("slot"))
    )
