"""Data checks: each check yields its failing rows; a suite reports one row per check.

Row-level checks (not-null, accepted values, expressions) of one table are
counted together in a single aggregation pass; grouped checks (uniqueness,
relationships, row counts) each add one aggregation. Nothing but the per-check
counts reaches the driver, and only when a caller asks whether to publish.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

NOT_NULL = "not_null"
UNIQUE = "unique"
UNIQUE_COMBINATION = "unique_combination"
ACCEPTED = "accepted"
ACCEPTED_FROM = "accepted_from"
EXPRESSION = "expression"
RELATIONSHIP = "relationship"
EQUAL_ROWCOUNT = "equal_rowcount"

ROW_LEVEL = (NOT_NULL, ACCEPTED, EXPRESSION)
RESULT_SCHEMA = "check_name string, failures bigint, severity string, status string"


@dataclass(frozen=True)
class Check:
    """One declared data test. ``severity`` is ``error`` (blocks publishing) or ``warn``."""
    name: str
    kind: str
    columns: tuple[str, ...] = ()
    values: tuple = ()
    predicate: str | None = None         # SQL condition that must hold; NULL passes
    other: DataFrame | None = field(default=None, compare=False)  # parent, lookup or peer table
    other_column: str | None = None
    severity: str = "error"
    where: str | None = None             # SQL condition; only rows that meet it are checked

    def only(self, where: str) -> "Check":
        """This check, limited to the rows that meet a SQL condition."""
        return replace(self, where=where)


def not_null(col: str, name: str | None = None, severity: str = "error") -> Check:
    return Check(name or f"not_null_{col}", NOT_NULL, (col,), severity=severity)


def unique(col: str, name: str | None = None, severity: str = "error") -> Check:
    return Check(name or f"unique_{col}", UNIQUE, (col,), severity=severity)


def unique_combination(cols: Sequence[str], name: str, severity: str = "error") -> Check:
    return Check(name, UNIQUE_COMBINATION, tuple(cols), severity=severity)


def accepted(col: str, values: Sequence, name: str | None = None, severity: str = "error") -> Check:
    return Check(name or f"accepted_{col}", ACCEPTED, (col,), tuple(values), severity=severity)


def accepted_from(col: str, lookup: DataFrame, lookup_col: str, name: str, extra: Sequence = (),
                  severity: str = "error") -> Check:
    """Non-NULL values must appear in a lookup table's column (or in ``extra``)."""
    return Check(name, ACCEPTED_FROM, (col,), tuple(extra), other=lookup, other_column=lookup_col,
                 severity=severity)


def expression(predicate: str, name: str, severity: str = "error") -> Check:
    return Check(name, EXPRESSION, predicate=predicate, severity=severity)


def relationship(col: str, parent: DataFrame, parent_col: str, name: str | None = None,
                 severity: str = "error") -> Check:
    return Check(name or f"relationship_{col}", RELATIONSHIP, (col,), other=parent, other_column=parent_col,
                 severity=severity)


def equal_rowcount(peer: DataFrame, name: str = "equal_rowcount", severity: str = "error") -> Check:
    return Check(name, EQUAL_ROWCOUNT, other=peer, severity=severity)


def _row_failure(check: Check) -> Column:
    failed = _breach(check)
    return failed if check.where is None else F.coalesce(F.expr(check.where), F.lit(False)) & failed


def _breach(check: Check) -> Column:
    if check.kind == NOT_NULL:
        return F.col(check.columns[0]).isNull()
    if check.kind == ACCEPTED:
        c = F.col(check.columns[0])
        return c.isNotNull() & ~c.isin(list(check.values))
    if check.kind == EXPRESSION:
        return F.coalesce(~F.expr(check.predicate), F.lit(False))
    raise ValueError(check.kind)


def failing_rows(df: DataFrame, check: Check) -> DataFrame:
    """The rows (or repeated values, or count pair) that make ``check`` fail."""
    if check.kind in ROW_LEVEL:
        return df.where(_row_failure(check))
    if check.where is not None:
        df = df.where(check.where)
    if check.kind in (UNIQUE, UNIQUE_COMBINATION):
        cols = list(check.columns)
        keyed = df.where(F.col(cols[0]).isNotNull()) if check.kind == UNIQUE else df
        return keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    if check.kind in (RELATIONSHIP, ACCEPTED_FROM):
        c = check.columns[0]
        parent = check.other.select(F.col(check.other_column).alias("_parent_key")).distinct()
        candidates = df.where(F.col(c).isNotNull())
        if check.values:
            candidates = candidates.where(~F.col(c).isin(list(check.values)))
        return candidates.join(parent, F.col(c) == F.col("_parent_key"), "left_anti")
    if check.kind == EQUAL_ROWCOUNT:
        # both counts in one aggregation over a signed union; no join needed
        signed = df.select(F.lit(1).alias("_mine"), F.lit(0).alias("_peer")) \
            .unionByName(check.other.select(F.lit(0).alias("_mine"), F.lit(1).alias("_peer")))
        counts = signed.agg(F.sum("_mine").cast("bigint").alias("rows"), F.sum("_peer").cast("bigint").alias("peer_rows"))
        return counts.select(F.coalesce("rows", F.lit(0)).alias("rows"),
                             F.coalesce("peer_rows", F.lit(0)).alias("peer_rows")) \
            .where(F.col("rows") != F.col("peer_rows"))
    raise ValueError(check.kind)


def _failure_count(df: DataFrame, check: Check) -> DataFrame:
    """One row, one column ``failures`` for a grouped check."""
    rows = failing_rows(df, check)
    if check.kind == EQUAL_ROWCOUNT:
        return rows.agg(F.coalesce(F.max(F.abs(F.col("rows") - F.col("peer_rows"))), F.lit(0)).alias("failures"))
    return rows.agg(F.count(F.lit(1)).alias("failures"))


def run_checks(df: DataFrame, checks: Sequence[Check], table_name: str | None = None) -> DataFrame:
    """One result row per check: name, failures, severity and pass / warn / fail status."""
    spark = df.sparkSession
    parts: list[DataFrame] = []
    row_level = [c for c in checks if c.kind in ROW_LEVEL]
    if row_level:
        counts = df.agg(*[F.count_if(_row_failure(c)).alias(f"c{i}") for i, c in enumerate(row_level)])
        names = F.create_map(*[x for i, c in enumerate(row_level) for x in (F.lit(f"c{i}"), F.lit(c.name))])
        long_form = counts.unpivot([], [f"c{i}" for i in range(len(row_level))], "_slot", "failures")
        parts.append(long_form.select(names[F.col("_slot")].alias("check_name"), "failures"))
    for c in checks:
        if c.kind not in ROW_LEVEL:
            parts.append(_failure_count(df, c).select(F.lit(c.name).alias("check_name"), "failures"))
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    severity = F.create_map(*[x for c in checks for x in (F.lit(c.name), F.lit(c.severity))])
    result = result.select("check_name", F.col("failures").cast("bigint").alias("failures"),
                           severity[F.col("check_name")].alias("severity"))
    status = F.when(F.col("failures") == 0, "pass").when(F.col("severity") == "warn", "warn").otherwise("fail")
    result = result.withColumn("status", status)
    if table_name is not None:
        result = result.select(F.lit(table_name).alias("table_name"), "*")
    return result


def failures_by_key(df: DataFrame, checks: Sequence[Check], row_key: Column) -> DataFrame:
    """What stands behind each failed check: one row per check and ``row_key`` of its failing rows.

    Columns are check_name, row_key, severity and failures (such rows). A repeated
    value is its own key and counts once; several columns are joined by ``|``, NULL
    as empty text. A difference in row counts has no key and is itself the number of
    failures. So the failures of a check add up to what :func:`run_checks` reports.
    All row-level checks share one pass over ``df``.
    """
    parts = []
    row_level = [c for c in checks if c.kind in ROW_LEVEL]
    if row_level:
        failed = F.array_compact(F.array(*[F.when(_row_failure(c), F.lit(c.name)) for c in row_level]))
        parts.append(df.select(F.explode(failed).alias("check_name"), row_key.cast("string").alias("row_key"), F.lit(1).alias("n")))
    for c in checks:
        if c.kind in ROW_LEVEL:
            continue
        key, n = row_key.cast("string"), F.lit(1)
        if c.kind in (UNIQUE, UNIQUE_COMBINATION):
            key = joined_key(*c.columns)
        elif c.kind == EQUAL_ROWCOUNT:
            key, n = F.lit(None).cast("string"), F.abs(F.col("rows") - F.col("peer_rows"))
        parts.append(failing_rows(df, c).select(F.lit(c.name).alias("check_name"), key.alias("row_key"), n.alias("n")))
    severity = F.create_map(*[F.lit(x) for c in checks for x in (c.name, c.severity)])
    return reduce(DataFrame.unionByName, parts).groupBy("check_name", "row_key").agg(F.sum("n").cast("bigint").alias("failures")) \
        .select("check_name", "row_key", severity[F.col("check_name")].alias("severity"), "failures")


def joined_key(*cols: str) -> Column:
    """The values of ``cols`` as one text, joined by ``|``, with nothing for NULL."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


# ---- declared schemas -------------------------------------------------------------------------

@dataclass(frozen=True)
class TableContract:
    """A table's declared columns (DDL, in order) and its NOT NULL columns."""
    name: str
    ddl: str
    not_null: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return _parse_datatype_string(self.ddl)


VIOLATION_SCHEMA = "table_name string, column_name string, problem string, failures bigint"


def contract_violations(df: DataFrame, contract: TableContract) -> DataFrame:
    """One row per violation: missing, extra or wrongly typed column (failures 1), or NULLs
    in a NOT NULL column (failures = such rows). No violation gives no rows."""
    spark = df.sparkSession
    declared = {f.name: f.dataType for f in contract.schema.fields}
    actual = {f.name: f.dataType for f in df.schema.fields}
    schema_rows = [(contract.name, c, "missing", 1) for c in declared if c not in actual]
    schema_rows += [(contract.name, c, "extra", 1) for c in actual if c not in declared]
    schema_rows += [(contract.name, c, "type", 1) for c in declared
                    if c in actual and actual[c].simpleString() != declared[c].simpleString()]
    out = spark.createDataFrame(schema_rows, VIOLATION_SCHEMA)
    checked = [c for c in contract.not_null if c in actual]
    if checked:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in checked])
        nulls = counts.unpivot([], checked, "column_name", "failures") \
            .select(F.lit(contract.name).alias("table_name"), "column_name", F.lit("null").alias("problem"),
                    F.col("failures").cast("bigint").alias("failures")) \
            .where(F.col("failures") > 0)
        out = out.unionByName(nulls)
    return out


def enforce_contract(df: DataFrame, contract: TableContract) -> DataFrame:
    """Cast to the declared types and column order (raises when a declared column is missing)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in contract.schema.fields])
