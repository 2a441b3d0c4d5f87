"""Relational operators: deduplication, dimension building, star joins, grouped measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   drop_null_keys: bool | Sequence[str] = False, small_groups: bool = False) -> DataFrame:
    """Keep the first row per key under ``order`` (give descending columns for "latest").

    Written as ``row_number() == 1`` so Catalyst plans a partial
    ``WindowGroupLimit`` before the shuffle: every map task already reduces a
    key to one row, which keeps a hot key from flooding one reducer.

    ``drop_null_keys`` also drops the row kept for a NULL key. The test is
    tied to the window value on purpose: a plain NULL filter on a key derived
    from parsed JSON would be pushed below the parsing projection and parse
    every record a second time. Give names to test only those keys.

    With ``small_groups`` rows are shuffled before they are sorted. The partial
    limit sorts whole input splits, whose size is up to the files; where no key
    has many rows, it saves little and takes the most memory of a task.
    """
    if small_groups:
        df = df.repartition(*keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    first = F.col("_rn") == 1
    keep = first
    if drop_null_keys:
        present = F.lit(True)
        for k in keys if drop_null_keys is True else drop_null_keys:
            present = present & F.col(k).isNotNull()
        keep = first & F.when(present, first).otherwise(F.lit(False))
    return df.withColumn("_rn", F.row_number().over(w)).where(keep).drop("_rn")


def distinct_members(df: DataFrame, col: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL values of ``col`` (minus ``exclude``), as one column."""
    members = df.select(col).where(F.col(col).isNotNull())
    if exclude:
        members = members.where(~F.col(col).isin(list(exclude)))
    return members.distinct()


def lookup_enrich(members: DataFrame, lookup: DataFrame, on: str,
                  marker: str = "is_missing_metadata") -> DataFrame:
    """Left join observed members to a lookup (exact, case-sensitive match).

    ``marker`` is true when the member found no lookup row. Lookup rows never
    observed do not appear. The lookup is a curated reference table; AQE
    broadcasts it at run time when its measured size is under the threshold
    and falls back to a sort-merge join otherwise.
    """
    tagged = lookup.withColumn("_matched", F.lit(True))
    return (members.join(tagged, on=on, how="left")
            .withColumn(marker, F.col("_matched").isNull()).drop("_matched"))


def append_sentinel(dim: DataFrame, row: Mapping[str, Column]) -> DataFrame:
    """Add one fixed member (built from typed literals) to a dimension, even an empty one."""
    spark = dim.sparkSession
    one = spark.range(1).select(*[row[c].cast(dim.schema[c].dataType).alias(c) for c in dim.columns])
    return dim.unionByName(one)


def count_flags(flags: Mapping[str, Column], total: str | None = "total") -> list[Column]:
    """Aggregate expressions: ``count(*)`` and one ``count_if`` per flag."""
    out = [F.count(F.lit(1)).alias(total)] if total else []
    out += [F.count_if(cond).alias(name) for name, cond in flags.items()]
    return out


def percent_rate(part: Column, whole: Column, scale: int = 1, precision: int = 5) -> Column:
    """``100 * part / whole`` rounded half up; NULL when ``whole`` is 0."""
    ratio = F.try_divide(part.cast("decimal(38,6)") * 100, whole.cast("decimal(38,6)"))
    return F.round(ratio, scale).cast(f"decimal({precision},{scale})")


def exact_quantiles(col: str, quantiles: Sequence[float], names: Sequence[str]) -> list[Column]:
    """Exact linearly interpolated quantiles (position ``q*(n-1)``) of the non-NULL values.

    One aggregate computes all of them; its partial buffers hold value counts,
    which stay small for whole-hour durations even in a hot group.
    """
    arr = F.percentile(F.col(col).cast("double"), F.array(*[F.lit(q) for q in quantiles]))
    return [F.element_at(arr, i + 1).alias(n) for i, n in enumerate(names)]


def rank_with_ties(df: DataFrame, partition: Sequence[str], order: Sequence[Column], top: int,
                   name: str = "rank") -> DataFrame:
    """Rows whose ``rank()`` within their partition is at most ``top``; ties at the edge are kept."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.rank().over(w)).where(F.col(name) <= top)


def newest_records(df: DataFrame, order: Sequence[Column], n: int, offset: int = 0) -> DataFrame:
    """The first ``n`` rows after skipping ``offset`` under a total order (a paged top-k)."""
    ordered = df.orderBy(*order)
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(n)


def order_report(df: DataFrame, by: str, descending: bool = True, tie_break: Sequence[str] = ()) -> DataFrame:
    """Sort a (small, aggregated) report by one measure: descending with NULLs first, or ascending
    with NULLs last; ``tie_break`` columns make the order total."""
    key = F.col(by).desc_nulls_first() if descending else F.col(by).asc_nulls_last()
    return df.orderBy(key, *[F.col(c).asc_nulls_last() for c in tie_break])
