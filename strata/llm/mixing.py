"""A training order that mixes sources to target weights along a curriculum."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import stored

STRETCHES = 4096
LUCK_BITS = 32


@dataclass(frozen=True)
class Schedule:
    """A source's weight over training time: (time, weight) points from 0 to 1, joined by straight lines."""

    points: tuple[tuple[float, float], ...]

    def demand(self) -> list[float]:
        """The integral of the weight from 0 to each point."""
        sums = [0.0]
        for (t0, w0), (t1, w1) in zip(self.points, self.points[1:]):
            sums.append(sums[-1] + (t1 - t0) * (w0 + w1) / 2)
        return sums


def fill_targets(sizes: Sequence[int], weights: Sequence[float], max_passes: float) -> list[float]:
    """Share the sum of ``sizes`` by ``weights``, none above ``max_passes`` times its size.

    What a capped source can't take is shared again among the others by weight, which comes
    down to one level: each target is the smaller of its cap and weight x level.
    """
    caps = [max_passes * size for size in sizes]
    left, weight = float(sum(sizes)), float(sum(weights))
    targets = [0.0] * len(caps)
    for i in sorted(range(len(caps)), key=lambda i: caps[i] / weights[i]):
        targets[i] = min(float(caps[i]), left * weights[i] / weight) if left > 0 else 0.0
        left -= targets[i]
        weight -= weights[i]
    return targets


def _time_of(share: Column, schedule: Schedule) -> Column:
    """The time at which ``share`` of a source's demand is met: the inverse of its integral."""
    sums = schedule.demand()
    time = F.lit(schedule.points[-1][0])
    need = share * F.lit(sums[-1])
    for i in reversed(range(len(sums) - 1)):
        (t0, w0), (t1, w1) = schedule.points[i : i + 2]
        rest = F.greatest(need - F.lit(sums[i]), F.lit(0.0))
        slope = (w1 - w0) / (t1 - t0)
        # rest = w0 x + slope x^2 / 2, solved for x without dividing by a slope near zero
        root = F.sqrt(F.greatest(F.lit(w0 * w0) + 2 * slope * rest, F.lit(0.0)))
        step = F.when(rest > 0, 2 * rest / (F.lit(w0) + root)).otherwise(F.lit(0.0))
        time = F.when(need <= F.lit(sums[i + 1]), F.lit(t0) + step).otherwise(time)
    return time


def _last_luck(sized: DataFrame, stretches: DataFrame) -> DataFrame:
    """Per source, the luck below which a document is used once more than above it, as ``source_no`` and ``cut``.

    ``stretches`` has what each stretch of a source's queue holds, where it starts and ``rest``, the part of the
    target beyond full passes.  Only the stretch in which the rest ends is looked at row by row.
    """
    ends = stretches.where((F.col("start") <= F.col("rest")) & (F.col("rest") < F.col("start") + F.col("held")))
    inside = sized.join(F.broadcast(ends.select("source_no", "stretch", "start", "rest")), ["source_no", "stretch"])
    lucks = inside.groupBy("source_no", "luck", "start", "rest").agg(F.sum("size").alias("size"))
    until = F.col("start") + F.sum("size").over(Window.partitionBy("source_no").orderBy("luck"))
    edges = lucks.select("source_no", "rest", (F.col("luck") + 1).alias("cut"), until.alias("until"))
    before = ends.select("source_no", "rest", F.shiftleft(F.col("stretch").cast("long"), LUCK_BITS - 12).alias("cut"), F.col("start").alias("until"))
    nearest = F.min(F.struct(F.abs(F.col("until") - F.col("rest")).alias("miss"), "cut"))
    return edges.unionByName(before).groupBy("source_no").agg(nearest.alias("nearest")).select("source_no", "nearest.cut")


def mix_sources(
    docs: DataFrame,
    size: Column,
    schedules: Sequence[Schedule],
    max_passes: int = 3,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with how often and when each document is trained on, as the struct ``mix``.

    Sources in code-point order, null last, take ``schedules`` in turn.  A source's weight is
    the integral of its schedule; targets share the size of all documents by weight, but a
    source gives at most ``max_passes`` times its own size.  ``mix`` has the document's ``size``,
    ``source_size``, ``target`` and ``positions``: one training time from 0 to 1 for each time the
    document is used, none if it is left out.

    Each source's documents queue in a fixed random order, by a hash of their id, pass after pass, until
    their sizes meet the target as nearly as whole documents can.  A document's place in the queue is
    the demand met so far, and inverting the schedule's integral gives the time.  The queue's ``STRETCHES``
    are summed exactly, and places within one are spread evenly.

    A column named mix is replaced.  Rows that share an id stand in one place and are used alike.  Documents without words take
    nothing; an empty table gives no rows.  The documents themselves don't move: they meet a table of
    the queues' stretches, as many per source at any size.
    """
    luck = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(7)), 64 - LUCK_BITS)
    stretch = F.shiftright(luck, LUCK_BITS - 12).cast("int")
    sized = stored(docs.select(F.col(source_col).alias("source"), size.cast("long").alias("size"), luck.alias("luck"), stretch.alias("stretch")), "sizes")
    held = stored(sized.groupBy("source", "stretch").agg(F.sum("size").alias("held")), "stretches")
    found = held.groupBy("source").agg(F.sum("held").alias("size")).collect()
    found.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8", "surrogatepass")))
    plans = [schedules[i % len(schedules)] for i in range(len(found))]
    targets = fill_targets([r["size"] for r in found], [p.demand()[-1] for p in plans], max_passes)
    recipe = docs.sparkSession.createDataFrame(
        [(i, r["source"], r["size"], t, int(t // r["size"]) if r["size"] else 0, i % len(schedules)) for i, (r, t) in enumerate(zip(found, targets))],
        "source_no int, name string, source_size long, target double, passes int, schedule int",
    )
    by_source = lambda table: table.join(F.broadcast(recipe), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    start = F.sum("held").over(Window.partitionBy("source_no").orderBy("stretch")) - F.col("held")
    queue = stored(by_source(held).withColumns({"start": start, "rest": F.col("target") - F.col("passes") * F.col("source_size")}), "queue")
    cuts = stored(_last_luck(by_source(sized), queue), "cuts")
    known = stored(queue.join(cuts, "source_no", "left").withColumn("cut", F.coalesce("cut", F.lit(0).cast("long"))), "queues")

    rows = docs.drop("mix")
    of_queue = F.col(source_col).eqNullSafe(F.col("mix.source")) & (stretch == F.col("mix.stretch"))
    placed = rows.join(F.broadcast(known.select(F.struct("*").alias("mix"))), of_queue)
    inside = luck.bitwiseAND((1 << LUCK_BITS - 12) - 1) / (1 << LUCK_BITS - 12)
    first = F.col("mix.start") + F.col("mix.held") * inside
    uses = F.when(size > 0, F.col("mix.passes") + (luck < F.col("mix.cut")).cast("int")).otherwise(0)
    shares = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(max_passes)), lambda k: k < uses),
        lambda k: F.least((first + k * F.col("mix.source_size")) / F.col("mix.target"), F.lit(1.0)),
    )

    def times_by(schedule: Schedule) -> Column:
        return F.transform(shares, lambda share: _time_of(share, schedule))

    times = F.coalesce(*[F.when(F.col("mix.schedule") == i, times_by(s)) for i, s in enumerate(schedules)])
    mix = F.struct(size.cast("long").alias("size"), F.col("mix.source_size").alias("source_size"), F.col("mix.target").alias("target"), times.alias("positions"))
    return placed.withColumn("mix", mix)
