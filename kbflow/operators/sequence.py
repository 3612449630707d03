"""Numbering rows in order within groups, without one task per hot group.

``row_number()`` over a window partitioned by the group sends each group to
a single task, so a group holding a third of the rows is sorted by one core.
:func:`number_within_groups` instead range-partitions on (group, order),
numbers rows inside each partition, and fixes up the few groups that span a
partition boundary with offsets from a table of at most two rows per
partition.  The same scheme gives running maxima (:func:`running_max`).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kbflow.session import ensure_checkpoint_dir, ship_package

_PART = "_seq_part"
_LOCAL = "_seq_local"


def _order_exprs(order: list[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def _ranged(df: DataFrame, keys: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition and sort; without a count, adaptive execution sizes the partitions.

    Coalesced partitions are adjacent key ranges, so each task still sees
    one contiguous, sorted range.
    """
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


def _same_as_previous(values: pd.DataFrame) -> pd.Series:
    """Per row: equal (NULL-safe) to the row before in all columns."""
    same = pd.Series(True, index=values.index)
    for name in values.columns:
        col = values[name]
        prev = col.shift(1)
        same &= (col == prev) | (col.isna() & prev.isna())
    if len(same):
        same.iloc[0] = False
    return same


def _local_numbers(group_cols: list[str]):
    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        carry_key = None
        carry_count = 0
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[group_cols].reset_index(drop=True)
            starts = ~_same_as_previous(keys)
            if carry_key is not None:
                first = keys.iloc[0]
                starts.iloc[0] = not all(
                    (pd.isna(a) and pd.isna(b)) or a == b for a, b in zip(first, carry_key))
            run_id = starts.cumsum()
            local = run_id.groupby(run_id).cumcount().astype("int64")
            if not starts.iloc[0] and carry_key is not None:
                first_run = run_id == run_id.iloc[0]
                local[first_run] += carry_count
            last_run = run_id == run_id.iloc[-1]
            carry_count = int(local[last_run].iloc[-1]) + 1
            carry_key = tuple(keys.iloc[-1])
            out = pdf.reset_index(drop=True)
            out[_PART] = part
            out[_LOCAL] = local.values
            yield out
    return number


def number_within_groups(df: DataFrame, group_cols: list[str], order: list[Column | str],
                         name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... per group in ``order``, ties broken arbitrarily.

    The numbered rows are checkpointed to the session's checkpoint folder, so
    the boundary offsets and the rows come from one materialized copy even if
    executors are lost.  With no ``group_cols`` the whole table is one group.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    sort_keys = [F.col(g) for g in group_cols] + _order_exprs(order)
    ranged = _ranged(df, sort_keys, partitions)
    schema = T.StructType(df.schema.fields + [T.StructField(_PART, T.IntegerType(), False),
                                              T.StructField(_LOCAL, T.LongType(), False)])
    numbered = ranged.mapInPandas(_local_numbers(group_cols), schema).checkpoint(eager=True)

    # Groups that appear in more than one partition, with their row counts.
    per_part = numbered.groupBy(_PART, *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    if group_cols:
        spanning = (per_part.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_parts"))
                    .filter("_parts > 1")
                    .select(*[F.col(g).alias(f"_span_{g}") for g in group_cols]))
        edges = per_part.join(spanning, [F.col(g).eqNullSafe(F.col(f"_span_{g}")) for g in group_cols],
                              "left_semi")
    else:
        edges = per_part
    before = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = edges.select(F.col(_PART).alias("_off_part"),
                           *[F.col(g).alias(f"_off_{g}") for g in group_cols],
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # At most two groups per partition span a boundary, so this table has at
    # most 2 x partitions rows whatever the data size.
    cond = [F.col(_PART) == F.col("_off_part")] + [
        F.col(g).eqNullSafe(F.col(f"_off_{g}")) for g in group_cols]
    joined = numbered.join(F.broadcast(offsets), cond, "left")
    return joined.select(*[F.col(c) for c in df.columns],
                         (F.coalesce(F.col("_offset"), F.lit(0)) + F.col(_LOCAL) + 1)
                         .cast("bigint").alias(name))


def _local_running_max(value_col: str, out_col: str):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        carry = None
        for pdf in batches:
            if pdf.empty:
                continue
            out = pdf.reset_index(drop=True)
            prev = out[value_col].cummax().ffill().shift(1)
            if carry is not None:
                prev = prev.fillna(carry)
                prev = prev.where(prev >= carry, carry)
            out[out_col] = prev
            last = out[value_col].max()
            if not pd.isna(last):
                carry = last if carry is None else max(carry, last)
            out[_PART] = part
            yield out
    return scan


def running_max(df: DataFrame, value: str, order: list[Column | str], name: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: the largest ``value`` over all rows strictly before each row in ``order``.

    NULL for the first row.  ``value`` must be a numeric column.  Runs as a
    range-partitioned scan plus a table of one maximum per partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ship_package(df.sparkSession)
    keys = _order_exprs(order)
    ranged = _ranged(df, keys, partitions)
    field = df.schema[value]
    schema = T.StructType(df.schema.fields + [T.StructField(name, field.dataType, True),
                                              T.StructField(_PART, T.IntegerType(), False)])
    scanned = ranged.mapInPandas(_local_running_max(value, name), schema).checkpoint(eager=True)
    part_max = scanned.groupBy(_PART).agg(F.max(value).alias("_pmax"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    prefix = part_max.select(F.col(_PART).alias("_p"), F.max("_pmax").over(earlier).alias("_before"))
    joined = scanned.join(F.broadcast(prefix), F.col(_PART) == F.col("_p"), "left")
    combined = F.greatest(F.col(name), F.col("_before"))
    return joined.select(*[F.col(c) for c in df.columns], combined.alias(name))
