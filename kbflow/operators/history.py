"""Every version a catalogue entry has had, from a table snapshot and the changes after it.

The state of an entry before a message is that of the message before, so a
version starts where a message differs from its predecessor.  Predecessors are
found by a segmented scan: events are sorted over the whole cluster by entry
and time, each partition compares its own neighbours, and what an entry was at
the end of one partition is carried into the next.  An entry that changes all
the time is thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kbflow.operators.messages import decoded_text
from kbflow.schemas import ENTRY_COLUMNS
from kbflow.session import ensure_checkpoint_dir

_ORDER = ["_at", "_partition", "_offset"]


def entry_digest(entry: Column, columns: list[tuple[str, str]] = ENTRY_COLUMNS) -> Column:
    """A checksum that is equal for entries equal in every column, NULLs included."""
    fields = [(F.unix_micros(entry[n]) if t == "timestamp" else entry[n]).alias(n) for n, t in columns]
    return F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}), 256)


def _carried(rows: DataFrame, values: dict[str, Column]) -> DataFrame:
    """``values`` of each entry in each partition, for entries that span several.

    At most two entries of a partition go on beyond it, so there are no more
    than two rows per partition.
    """
    parts = rows.groupBy("_part", "_id").agg(*[v.alias(n) for n, v in values.items()])
    spanning = parts.groupBy("_id").agg(F.count("*").alias("_parts")).filter("_parts > 1").select("_id")
    return parts.join(spanning, "_id", "left_semi")


def _with_carried(rows: DataFrame, carried: DataFrame) -> DataFrame:
    """Join rows with what other partitions know of their entry (a table of at most two rows per partition)."""
    return rows.join(F.broadcast(carried), ["_part", "_id"], "left")


def entry_events(base: DataFrame, parsed: DataFrame, columns: list[tuple[str, str]] = ENTRY_COLUMNS) -> DataFrame:
    """First versions, changes and deletions in one table: ``_id``, when and where from, and ``_entry``.

    ``_entry`` is NULL for a deletion, a message with a key but no value.
    """
    changes = parsed.where("status = 'ok'").select(
        F.col("entry.id").alias("_id"), F.col("timestamp").alias("_at"), F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"), F.struct(*[F.col(f"entry.{n}") for n, _ in columns]).alias("_entry"))
    deletions = parsed.where("value IS NULL AND key IS NOT NULL").select(
        decoded_text("key").alias("_id"), F.col("timestamp").alias("_at"), F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"), F.lit(None).cast(changes.schema["_entry"].dataType).alias("_entry"))
    first = base.select(
        F.col("id").alias("_id"), F.lit(None).cast("timestamp").alias("_at"), F.lit(None).cast("int").alias("_partition"),
        F.lit(None).cast("bigint").alias("_offset"), F.struct(*[F.col(n).cast(t).alias(n) for n, t in columns]).alias("_entry"))
    return first.unionByName(changes).unionByName(deletions)


def current_entries(base: DataFrame, parsed: DataFrame, columns: list[tuple[str, str]] = ENTRY_COLUMNS) -> DataFrame:
    """The catalogue once all messages are applied, deletions included: the current rows of :func:`version_history`.

    Only the last event of an entry counts, which aggregates before the
    shuffle.  Entries that no message names pass through.
    """
    events = entry_events(base.limit(0), parsed, columns)
    last = events.groupBy("_id").agg(F.max_by(F.struct("_entry"), F.struct(*_ORDER)).alias("_last"))
    untouched = base.join(events.select(F.col("_id").alias("id")).distinct(), "id", "left_anti")
    return untouched.select(*[F.col(n).cast(t).alias(n) for n, t in columns]).unionByName(
        last.filter("_last._entry IS NOT NULL").select("_last._entry.*"))


def version_history(base: DataFrame, parsed: DataFrame, columns: list[tuple[str, str]] = ENTRY_COLUMNS) -> DataFrame:
    """One row per version: the entry's columns, ``version_no``, ``valid_from`` and ``valid_to``.

    ``base`` holds the first versions, valid since ever (``valid_from`` is
    NULL).  Messages (see :func:`~kbflow.operators.messages.parse_entry_messages`)
    apply by timestamp, partition and offset: one that repeats the current
    version changes nothing, and one without a value ends it.  ``valid_to`` of a
    current version is NULL.  Numbers go on after a deletion.  Malformed
    messages are left out.

    Only entries that any message names are sorted; all others pass through.
    """
    ensure_checkpoint_dir(base.sparkSession)
    messages = entry_events(base.limit(0), parsed, columns)
    named = messages.select(F.col("_id").alias("id")).distinct()
    unchanged = base.join(named, "id", "left_anti").select(
        *[F.col(n).cast(t).alias(n) for n, t in columns], F.lit(1).cast("bigint").alias("version_no"),
        F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))

    touched = entry_events(base.join(named, "id", "left_semi"), parsed, columns)
    rows = (touched.withColumn("_digest", F.when(F.col("_entry").isNull(), "deleted")
                               .otherwise(entry_digest(F.col("_entry"), columns)))
            .repartitionByRange("_id", *_ORDER).withColumn("_part", F.spark_partition_id()).checkpoint())
    in_order = Window.partitionBy("_part", "_id").orderBy(*_ORDER)
    across = Window.partitionBy("_id").orderBy("_part")

    # What an entry was before each event; "deleted" also stands for one that was never there.
    last = _carried(rows, {"_last": F.max_by("_digest", F.struct(F.col("_at").isNotNull(), *_ORDER))}).select(
        "_part", "_id", F.lag("_last").over(across).alias("_carried"))
    before = F.coalesce(F.lag("_digest").over(in_order), "_carried", F.lit("deleted"))
    events = (_with_carried(rows, last).withColumn("_before", before).filter("_digest != _before")
              .withColumn("_starts", F.col("_entry").isNotNull().cast("bigint")).drop("_carried", "_before", "_digest")
              .checkpoint())

    # Numbers of versions in earlier partitions, and the next event in later ones.
    sums = _carried(events, {"_started": F.sum("_starts"), "_first": F.min("_at")}).select(
        "_part", "_id", F.sum("_started").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.lead("_first").over(across).alias("_later"))
    number = F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) + F.coalesce("_earlier", F.lit(0))
    versions = (_with_carried(events, sums).withColumn("version_no", number)
                .withColumn("valid_to", F.coalesce(F.lead("_at").over(in_order), "_later")).filter("_starts = 1")
                .select("_entry.*", F.col("version_no").cast("bigint"), F.col("_at").alias("valid_from"), "valid_to"))
    return unchanged.unionByName(versions)


def daily_changes(base: DataFrame, parsed: DataFrame, columns: list[tuple[str, str]] = ENTRY_COLUMNS) -> DataFrame:
    """What became of every entry from the start of a UTC day to its end: ``(entry_id, day, change, changed_columns)``.

    ``change`` is ``added``, ``removed`` or ``changed``; ``changed_columns`` names the
    columns that differ, sorted, and is empty for the other two.  Changes undone on
    the same day don't show.  ``base`` and ``parsed`` are as for :func:`version_history`;
    a late message counts on the day of its own timestamp.

    An entry's last message of a day tells its state at the end of that day, and
    finding it aggregates before the shuffle.  So an entry that changes all the time
    costs one row per day and task.
    """
    ensure_checkpoint_dir(base.sparkSession)
    ends = (entry_events(base.limit(0), parsed, columns).groupBy("_id", F.to_date("_at").alias("_day"))
            .agg(F.max_by("_entry", F.struct(*_ORDER)).alias("_entry")).checkpoint())
    named = ends.select(F.col("_id").alias("id")).distinct()
    starts = entry_events(base.join(named, "id", "left_semi"), parsed.limit(0), columns).select(
        "_id", F.lit(None).cast("date").alias("_day"), "_entry")
    by_day = Window.partitionBy("_id").orderBy(F.asc_nulls_first("_day"))
    days = starts.unionByName(ends).withColumn("_before", F.lag("_entry").over(by_day)).where("_day IS NOT NULL")
    before, after = F.col("_before"), F.col("_entry")
    differing = F.array_compact(F.array(*[
        F.when(~before[n].eqNullSafe(after[n]), F.lit(n)) for n in sorted(n for n, _ in columns)]))
    change = (F.when(before.isNull() & after.isNotNull(), "added").when(before.isNotNull() & after.isNull(), "removed")
              .when(before.isNotNull() & (F.size(differing) > 0), "changed"))
    return (days.select(F.col("_id").alias("entry_id"), F.col("_day").alias("day"), change.alias("change"),
                        differing.alias("changed_columns")).where("change IS NOT NULL")
            .withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns"))
                        .otherwise(F.array().cast("array<string>"))))


def holder_digest(changes: DataFrame, holdings: DataFrame) -> DataFrame:
    """Daily changes for every institution that holds the entry, one row each."""
    holders = holdings.where("institution_id IS NOT NULL").select("institution_id", "entry_id").distinct()
    return changes.join(holders, "entry_id").select("institution_id", "day", "entry_id", "change", "changed_columns")
