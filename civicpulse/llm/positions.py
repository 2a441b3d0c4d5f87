"""Gapless places of rows within their groups, however large one group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from civicpulse.llm.names import unused
from civicpulse.session import written_once


def with_positions(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """The rows with column ``name``: their place in their group, from 0, ascending by ``order``.

    ``group`` must not hold nulls; nulls in ``order`` come first. Rows equal in
    ``order`` take neighbouring places in any order. Rows are dealt to tasks by
    ranges of group and order, so a group that holds a third of the table is
    spread over a third of the tasks, and so are rows that are all equal. Each
    task numbers its own rows; only one count for each task and group is added
    up. The rows are stored twice in the shared folder: numbers that a task gave
    out stay the same when another task must run again.
    """
    tie, at, part, first, shift = unused(rows, "_tie", "_at", "_part", "_first", "_shift")
    stored = written_once(rows.withColumn(tie, F.monotonically_increasing_id()), "unplaced")
    keys = [group, *order, tie]
    ranked = written_once(stored.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(tie)
                          .withColumn(at, F.monotonically_increasing_id())
                          .withColumn(part, F.shiftright(at, 33)), "ranked")
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    shifts = (ranked.groupBy(group, part).agg(F.min(at).alias(first), F.count("*").alias(shift))
              .select(group, part, (F.coalesce(F.sum(shift).over(earlier), F.lit(0)) - F.col(first)).alias(shift)))
    return ranked.join(shifts, [group, part]).withColumn(name, F.col(at) + F.col(shift)).drop(at, part, shift)
