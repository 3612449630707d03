"""Mixing sources to target weights along a curriculum.

Every source has a weight schedule over training progress (0 to 1).  Its
integral is the source's share of all words taken.  A source too small for
its share is repeated at most ``max_repeats`` times, and what it cannot give
is shared among the others by weight.  Within a source, documents stand in a
fixed pseudo-random order; the demand for the source adds up along its
schedule, and a document's training position is the progress at which the
demand reaches it.

All of it runs as DataFrame expressions.  Running sums are taken in two
steps, over a fixed number of slices per source and within each slice, so a
source with most of the documents is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kbflow.llm.shared import keep

Schedule = Sequence[tuple[float, float]]

#: Running sums of a source are split at this many places.
SLICES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def _area(schedule: Schedule) -> float:
    """Integral of a piecewise-linear schedule of (progress, weight) points."""
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))


def _progress(share: Column, kind: Column, schedules: Sequence[Schedule]) -> Column:
    """The progress at which ``share`` of a source's demand has come up, for schedule number ``kind``."""
    found = F.lit(None).cast("double")
    for number, schedule in reversed(list(enumerate(schedules))):
        total, before, parts = _area(schedule), 0.0, []
        for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
            area = (t1 - t0) * (w0 + w1) / 2
            if area > 0:
                rest = F.greatest(share * total - before, F.lit(0.0))
                # Solves w0 * x + slope * x^2 / 2 = rest for the progress x within the segment.
                root = F.sqrt(F.greatest(F.lit(w0 * w0) + rest * (2 * (w1 - w0) / (t1 - t0)), F.lit(0.0)))
                at = F.when(rest > 0, rest * 2 / (root + w0)).otherwise(0.0)
                before += area
                parts.append((before, F.least(at + t0, F.lit(t1))))
        own = parts[-1][1]
        for end, at in reversed(parts[:-1]):
            own = F.when(share * total <= end, at).otherwise(own)
        found = F.when(kind == number, own).otherwise(found)
    return found


def source_targets(sizes: DataFrame, schedules: Sequence[Schedule], max_repeats: int) -> DataFrame:
    """Words to take from each source: ``source, source_size, target, kind``.

    ``sizes`` has one row per source.  Sources in order of their code points,
    null last, take the schedules in turn.  The targets solve
    ``sum(min(max_repeats * size, weight * level)) = sum(size)``.
    """
    kind = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedules)
    weight = F.element_at(F.array(*[F.lit(float(_area(s))) for s in schedules]), F.col("kind") + 1)
    ranked = (sizes.withColumn("kind", kind).withColumn("weight", weight)
              .withColumn("most", F.col("source_size") * float(max_repeats))
              .withColumn("ratio", F.col("most") / F.col("weight")))
    order = Window.orderBy("ratio", "kind", F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    levels = ranked.withColumn("level", level)
    # The first source that is not exhausted at its level sets the level of all.
    first = F.min(F.when(F.col("level") <= F.col("ratio") * (1 + 1e-12), F.struct("ratio", "level"))).over(
        Window.partitionBy())
    return levels.withColumn("first", first).select(
        "source", "source_size", F.least("most", F.col("weight") * F.col("first.level")).alias("target"), "kind")


def _words_before(rows: DataFrame, words: Column, name: str) -> DataFrame:
    """``rows`` with the sum of ``words`` before each one in the fixed order of its source, as ``name``."""
    sliced = rows.withColumn("_words", words).withColumn("_slice", F.pmod(F.xxhash64("row_key"), F.lit(SLICES)))
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sliced.groupBy("source", "_slice").agg(F.sum("_words").alias("_sum"))
               .select(F.col("source").alias("_s"), F.col("_slice").alias("_p"),
                       F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")))
    within = (Window.partitionBy("source", "_slice").orderBy("row_key", "row_number")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (sliced.withColumn("_inner", F.coalesce(F.sum("_words").over(within), F.lit(0)))
            .join(offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_slice") == F.col("_p")))
            .select(*rows.columns, (F.col("_offset") + F.col("_inner")).alias(name)))


def plan_mix(docs: DataFrame, schedules: Sequence[Schedule], max_repeats: int = 3) -> DataFrame:
    """How often each document is taken and where in training.

    ``docs`` needs ``doc_id, text`` and ``source``.  Returns one row per input
    row: ``doc_id, size`` (words), ``source_size, target`` (words of its
    source), ``copies, taken`` (words), ``positions`` (training progress of
    each copy, ascending), and ``row_key, row_number``, which tell equal rows
    apart.  Documents are taken whole: those that would exceed a source's
    target are passed over, until no other document fits what is missing.

    A null text has no words and is never taken; a null source is a source.
    The same table always gives the same plan.
    """
    sized = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64("doc_id", "text", "source").alias("row_key"))
    sized = keep(sized.withColumn("row_number", F.row_number().over(
        Window.partitionBy("row_key").orderBy("doc_id"))), "sizes")
    targets = keep(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                  schedules, max_repeats), "targets")

    placed = _words_before(sized, F.col("size"), "before").join(
        targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    placed = keep(placed.withColumn("rounds", F.when(F.col("source_size") > 0, F.floor(
                      F.col("target") / F.col("source_size") + 1e-9)).otherwise(0))
                  .withColumn("rest", F.greatest(F.col("target") - F.col("rounds") * F.col("source_size"), F.lit(0.0))),
                  "placed")

    # Each pass takes at least the first document that fits in each source.
    left = placed.select("source", "size", "row_key", "row_number", F.col("rest").alias("missing"))
    extra = left.limit(0)
    while True:
        fitting = keep(_words_before(left.filter("size > 0 and size <= missing"), F.col("size"), "ahead"), "fitting")
        if fitting.isEmpty():
            break
        fits = F.col("ahead") + F.col("size") <= F.col("missing")
        extra = extra.union(fitting.filter(fits).drop("ahead"))
        words = fitting.filter(fits).groupBy(F.col("source").alias("s")).agg(F.sum("size").alias("words"))
        left = (fitting.filter(~fits).join(words, F.col("source").eqNullSafe(F.col("s")))
                .select("source", "size", "row_key", "row_number", (F.col("missing") - F.col("words")).alias("missing")))
    extra = extra.select("row_key", "row_number", F.lit(True).alias("extra"))
    placed = placed.join(extra, ["row_key", "row_number"], "left").withColumn("extra", F.coalesce("extra", F.lit(False)))
    placed = _words_before(placed, F.when(F.col("extra"), F.col("size")).otherwise(0), "extra_before")
    placed = placed.withColumn("copies", F.when(
        F.col("size") > 0, F.col("rounds") + F.col("extra").cast("int")).otherwise(0).cast("int"))

    def position(copy: Column) -> Column:
        reached = copy * F.col("source_size") + F.when(
            copy < F.col("rounds"), F.col("before")).otherwise(F.col("extra_before"))
        return _progress(reached / F.col("target"), F.col("kind"), schedules)

    copies = F.filter(F.array(*[F.lit(i) for i in range(max_repeats)]), lambda i: i < F.col("copies"))
    return placed.select("doc_id", "size", "source_size", "target", "copies",
                         (F.col("copies") * F.col("size")).alias("taken"),
                         F.transform(copies, position).alias("positions"), "row_key", "row_number")


def mix_documents(docs: DataFrame, schedules: Sequence[Schedule], max_repeats: int = 3) -> DataFrame:
    """The rows of ``docs`` as training takes them: each as often as planned, sorted by position.

    See :func:`plan_mix`.  Columns are those of ``docs``.  Rows that differ only
    in columns the plan does not read are told apart by those.
    """
    plan = plan_mix(docs, schedules, max_repeats).filter("copies > 0").select(
        F.col("row_key").alias("_plan_key"), F.col("row_number").alias("_plan_number"), "positions")
    columns = [F.col(f"row.{c}").alias(c) for c in docs.columns]
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text", "source").alias("_key"))
    others = F.xxhash64(F.to_json(F.struct(F.lit(0).alias("_"), *[
        F.col(f"row.{c}") for c in docs.columns if c not in ("doc_id", "text", "source")])))
    numbered = rows.withColumn("_number", F.row_number().over(Window.partitionBy("_key").orderBy(others)))
    return (numbered.join(plan, (F.col("_key") == F.col("_plan_key")) & (F.col("_number") - F.col("_plan_number") == 0))
            .select("row", F.explode("positions").alias("position"))
            .repartitionByRange("position").sortWithinPartitions("position").select(*columns))
