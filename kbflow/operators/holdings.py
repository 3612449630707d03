"""Holder sets: which institutions hold an entry, as space-joined id strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def joined_id_set(ids: Column | str) -> Column:
    """Aggregate: distinct non-NULL ids as decimal text, sorted as text, space-joined.

    Text order puts ``10`` before ``9``; all NULL gives ``''``.  ``collect_set``
    aggregates partially on the map side, so repeated rows never cross the
    shuffle and a popular entry's reducer merges one set per map task.
    """
    col = F.col(ids) if isinstance(ids, str) else ids
    return F.array_join(F.array_sort(F.collect_set(col.cast("string"))), " ")


def holdings_set_strings(holdings: DataFrame, key: str = "entry_id",
                         institution: str = "institution_id",
                         registry: str = "registry_id") -> DataFrame:
    """``(entry_id, holdings_instid, holdings_regid)``, one row per distinct entry id."""
    return (holdings.groupBy(key)
            .agg(joined_id_set(institution).alias("holdings_instid"),
                 joined_id_set(registry).alias("holdings_regid")))


def with_recomputed_holdings(entries: DataFrame, holdings: DataFrame) -> DataFrame:
    """Replace the stored holder strings of each entry with ones built from ``holdings``.

    Holdings are reduced to one row per entry before the join, so the join is
    one-to-one and a popular entry does not skew it.  Entries without
    holdings get ``''``; holdings of unknown entries drop out of the join.
    """
    sets = holdings_set_strings(holdings).withColumnRenamed("entry_id", "_holder_entry")
    joined = entries.drop("holdings_instid", "holdings_regid").join(
        sets, F.col("id") == F.col("_holder_entry"), "left")
    return joined.select(
        *[c for c in entries.columns if c not in ("holdings_instid", "holdings_regid")],
        F.coalesce("holdings_regid", F.lit("")).alias("holdings_regid"),
        F.coalesce("holdings_instid", F.lit("")).alias("holdings_instid"),
    ).select(*entries.columns)


def changed_holdings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Entries whose holders differ between two snapshots: ``(entry_id, holdings_instid, holdings_regid)`` of the later.

    Both snapshots are read and grouped together, so each row is shuffled once
    at most.  Rows recorded again and repeated rows are no change; an entry that
    lost all its holders has ``''``.
    """
    def part(holdings: DataFrame, later: bool) -> DataFrame:
        return holdings.select("entry_id", "institution_id", "registry_id", F.lit(later).alias("later"))

    def ids(column: str, later: bool) -> Column:
        return joined_id_set(F.when(F.col("later") == later, F.col(column)))

    sets = part(before, False).unionByName(part(after, True)).groupBy("entry_id").agg(
        ids("institution_id", False).alias("old_instid"), ids("registry_id", False).alias("old_regid"),
        ids("institution_id", True).alias("holdings_instid"), ids("registry_id", True).alias("holdings_regid"))
    return (sets.where("old_instid != holdings_instid OR old_regid != holdings_regid")
            .select("entry_id", "holdings_instid", "holdings_regid"))


def holder_churn(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per institution, the entries it gained and lost between two snapshots, and those it held in each.

    ``(institution_id, gained, lost, held_before, held_after)``.  Entries are
    counted once, however often a snapshot repeats them.  Pairs are reduced
    before they are counted, so a large institution is spread by its entries.
    """
    def part(holdings: DataFrame, later: int) -> DataFrame:
        return holdings.where("institution_id IS NOT NULL").select(
            "institution_id", "entry_id", F.lit(later).alias("later"))

    first, last = F.col("first"), F.col("last")
    return (part(before, 0).unionByName(part(after, 1)).groupBy("institution_id", "entry_id")
            .agg(F.min("later").alias("first"), F.max("later").alias("last"))
            .groupBy("institution_id").agg(
                F.count_if(first == 1).alias("gained"), F.count_if(last == 0).alias("lost"),
                F.count_if(first == 0).alias("held_before"), F.count_if(last == 1).alias("held_after")))


def _id_set(text: Column) -> Column:
    """A stored space-joined id string as a sorted set of non-empty ids."""
    return F.array_sort(F.array_distinct(F.filter(F.split(F.coalesce(text, F.lit("")), " "),
                                                  lambda x: x != "")))


def stale_holdings_strings(entries: DataFrame, holdings: DataFrame) -> DataFrame:
    """Entries whose stored holder strings name other ids than the holdings table.

    ``(id, stored_instid, rebuilt_instid, stored_regid, rebuilt_regid)``;
    stored strings are compared as id sets, so order and repeats in them do
    not count as differences, and NULL equals ''.
    """
    sets = holdings_set_strings(holdings).withColumnRenamed("entry_id", "_holder_entry")
    joined = entries.select("id", "holdings_instid", "holdings_regid").join(
        sets.withColumnRenamed("holdings_instid", "_inst").withColumnRenamed("holdings_regid", "_reg"),
        F.col("id") == F.col("_holder_entry"), "left")
    rebuilt_inst = F.coalesce(F.col("_inst"), F.lit(""))
    rebuilt_reg = F.coalesce(F.col("_reg"), F.lit(""))
    differs = ((_id_set(F.col("holdings_instid")) != _id_set(rebuilt_inst))
               | (_id_set(F.col("holdings_regid")) != _id_set(rebuilt_reg)))
    return joined.where(differs).select(
        "id", F.col("holdings_instid").alias("stored_instid"), rebuilt_inst.alias("rebuilt_instid"),
        F.col("holdings_regid").alias("stored_regid"), rebuilt_reg.alias("rebuilt_regid"))
