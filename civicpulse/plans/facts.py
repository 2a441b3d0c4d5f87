"""Building and maintaining the stored complaint fact table.

* full build: every raw row -> staged -> enriched -> fact rows;
* incremental merge: a later run keeps only rows loaded after the stored
  fact's newest load stamp and upserts them by ``complaint_id``, rewriting
  only the creation months it touches (:func:`plan_merge`);
* daily replay: the result of one incremental run per load stamp, computed in
  one pass (see :func:`replay_deltas`) and stored as one partition per run;
* schema evolution: a merge into a table that lacks a newer column;
* full refresh: replace the stored fact, dimensions and summary together.

Every stored version is checked against its declared schema before it is
published. One breach is reported without blocking: a fact row without a load
stamp, which only rows added to the raw table by hand can cause.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from civicpulse.operators import quality as Q
from civicpulse.operators.incremental import merge_upsert, newer_than_target
from civicpulse.operators.relational import latest_per_key
from civicpulse.plans import models as M
from civicpulse.plans.contracts import DIM_BOROUGH, DIM_COMPLAINT_TYPE, DASHBOARD_DAILY_SUMMARY, FCT_COMPLAINTS
from civicpulse.plans.inputs import ComplaintTables, complaint_tables
from civicpulse.sources.store import TableStore, Written

# The run that first built the fact in the merge scenario: loads before the cut-off, as of that morning.
FIRST_RUN_CUTOFF = "2025-05-01 00:00:00"
FIRST_RUN_AS_OF = "2025-05-01 06:00:00"


REPORTED_ONLY = {("fct_complaints", "extracted_at", "null")}   # (table, column, problem)


class PublishBlocked(RuntimeError):
    """A table broke its declared schema and did not replace the stored version."""


@dataclass
class PublishResult:
    """Where a checked table was written, what it broke, and whether it became current."""
    written: Written
    violations: list
    published: bool = False

    @property
    def blocking(self) -> list:
        return [v for v in self.violations if v[:3] not in REPORTED_ONLY]

    def require(self) -> "PublishResult":
        """This result, or an error when a breach blocks the table."""
        if self.blocking:
            raise PublishBlocked(f"{self.written.name}: {self.blocking}")
        return self

    @property
    def path(self) -> str:
        return self.written.path

    def read(self, store: TableStore) -> DataFrame:
        return store.read_written(self.written)


def checked_write(store: TableStore, df: DataFrame, contract: Q.TableContract, name: str | None = None,
                  partition_by: str | list[str] | None = None, replace: list[str] | None = None) -> PublishResult:
    """Cast to ``contract`` and write a new version, not yet published, with what it breaks.

    Only the folders this version wrote are checked: carried-over partitions
    were checked when they were published.
    """
    table = name or contract.name
    missing = [f.name for f in contract.schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table}: declared columns missing {missing}")
    written = store.write_version(table, Q.enforce_contract(df, contract), partition_by, replace)
    violations = [tuple(v) for v in Q.contract_violations(store.read_written(written, new_only=True),
                                                          contract).collect()]  # a few rows at most
    declared = set(contract.schema.fieldNames())
    violations += [(contract.name, c, "extra", 1) for c in df.columns if c not in declared]
    return PublishResult(written, violations)


def checked_publish(store: TableStore, df: DataFrame, contract: Q.TableContract, name: str | None = None,
                    partition_by: str | list[str] | None = None, replace: list[str] | None = None) -> PublishResult:
    """Write a new version and publish it only when it has no blocking violation.

    A version with violations (missing, extra or mistyped columns, NULLs in
    NOT NULL columns) stays written but unpublished, so readers keep the
    previous version; the caller gets the violations and can still read it.
    """
    result = checked_write(store, df, contract, name, partition_by, replace)
    if not result.blocking:
        store.commit(result.written)
        result.published = True
    return result


@dataclass
class MergePlan:
    """An upsert limited to the partitions it touches."""
    touched: list[str]         # partition values rewritten
    rewritten: DataFrame       # new contents of the touched partitions
    candidate: DataFrame       # the whole table as it will read after publishing


def plan_merge(store: TableStore, incoming: DataFrame, name: str = "fct_complaints", key: str = "complaint_id",
               part: Column | None = None, keys: DataFrame | None = None) -> MergePlan:
    """Upsert ``incoming`` into a stored partitioned table, touching as few partitions as possible.

    A partition is touched when it holds an incoming row or the stored version
    of an incoming key (a complaint's creation month can change). Finding
    those reads only the key and partition columns; the rewrite reads only the
    touched partitions. Only the distinct partition values reach the driver.
    The incoming rows are written once, as several steps read them.

    ``part`` is the table's partition value (the creation month by default).
    With ``keys`` (one column), stored rows of all those keys are replaced, also
    of keys for which nothing comes in.
    """
    part = (F.col("created_month") if part is None else part).cast("string").alias("_part")
    incoming = store.stage(incoming)
    target = store.read(name)
    replaced = incoming.select(key).distinct() if keys is None else keys
    old = target.select(key, part).join(replaced, key, "left_semi").select("_part")
    values = [r[0] for r in old.unionByName(incoming.select(part)).distinct().collect()]
    touched = sorted(v for v in values if v is not None)
    stored = store.read(name, parts=touched)
    if keys is not None:
        stored = stored.join(keys, key, "left_anti")
    rewritten = merge_upsert(stored, incoming, [key])
    untouched = [v for v in store.partitions(name) if v not in set(touched)]
    candidate = store.read(name, parts=untouched).unionByName(rewritten.select(*target.columns),
                                                              allowMissingColumns=True)
    return MergePlan(touched, rewritten, candidate)


def merge_into_fact(store: TableStore, incoming: DataFrame, name: str = "fct_complaints",
                    contract: Q.TableContract = FCT_COMPLAINTS, keys: DataFrame | None = None) -> PublishResult:
    """Upsert ``incoming`` into the stored fact, rewriting only the months it touches (see :func:`plan_merge`)."""
    plan = plan_merge(store, incoming, name, keys=keys)
    return checked_publish(store, plan.rewritten, contract, name, "created_month", replace=plan.touched)


def fact_build(raw: DataFrame, as_of: str | dt.datetime = M.DEFAULT_AS_OF) -> DataFrame:
    """Fact rows from all given raw rows at ``as_of``."""
    return M.fact_rows(M.enriched_complaints(M.staged_complaints(raw), as_of), as_of)


def fact_complaints_full_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the fact from every raw row, enforce its schema, store it and return the stored table."""
    store = TableStore.for_session(spark, "fact")
    result = checked_publish(store, complaint_tables(spark, base_dir).fact, FCT_COMPLAINTS,
                             partition_by="created_month").require()
    return result.read(store)


def incremental_run(store: TableStore, raw: DataFrame, as_of: str | dt.datetime,
                    name: str = "fct_complaints") -> PublishResult:
    """One scheduled fact run: rows loaded after the stored fact's newest stamp, upserted by id."""
    rows = fact_build(raw, as_of)
    if not store.exists(name):
        return checked_publish(store, rows, FCT_COMPLAINTS, name, partition_by="created_month")
    incoming = newer_than_target(rows, store.read(name))
    return merge_into_fact(store, incoming, name)


def fact_complaints_incremental_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run 1 over the loads before the cut-off, then run 2 over everything, merged into run 1's table."""
    raw = complaint_tables(spark, base_dir).raw
    store = TableStore.for_session(spark, "fact")
    first = raw.where(F.col("extracted_at") < F.lit(FIRST_RUN_CUTOFF).cast("timestamp_ntz"))
    incremental_run(store, first, FIRST_RUN_AS_OF).require()
    return incremental_run(store, raw, M.DEFAULT_AS_OF).require().read(store)


def fact_schema_evolution(spark: SparkSession, base_dir: str, new_column: str = "submission_channel") -> DataFrame:
    """Merge run 2 into a stored run-1 fact that predates ``new_column``; the column is added."""
    raw = complaint_tables(spark, base_dir).raw
    store = TableStore.for_session(spark, "fact")
    first = fact_build(raw.where(F.col("extracted_at") < F.lit(FIRST_RUN_CUTOFF).cast("timestamp_ntz")),
                       FIRST_RUN_AS_OF).drop(new_column)
    store.publish("fct_complaints", first, partition_by="created_month")
    target = store.read("fct_complaints")
    incoming = newer_than_target(fact_build(raw, M.DEFAULT_AS_OF), target)
    # the stored version lacks the new column, so every month is rewritten once with it added
    merged = merge_upsert(target, incoming, ["complaint_id"])
    return checked_publish(store, merged, FCT_COMPLAINTS, partition_by="created_month").read(store)


def written_deliveries(raw: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """The raw rows that replayed daily runs write, with their complaint id (see :func:`replay_deltas`).

    Both shuffles carry each record once, as unparsed text. Two loads have
    different stamps, so file name and stamp alone tell which delivery is later.
    """
    keyed = M.keyed_deliveries(raw.where(F.col("extracted_at").isNotNull()))
    if keys is not None:
        keyed = keyed.join(keys, "complaint_id", "left_semi")
    # rows joined to keys are already shuffled or few
    per_file = latest_per_key(keyed, ["complaint_id", "extracted_at", "source_filename"], M.latest_row_order(),
                              drop_null_keys=["complaint_id"], small_groups=keys is None)
    order = F.struct("source_filename", "extracted_at")
    # a load's greatest file comes first, so the load's other rows are never greater than all before them
    before = Window.partitionBy("complaint_id").orderBy("extracted_at", F.col("source_filename").desc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    flagged = per_file.withColumn("_prev_o", F.max(order).over(before))
    return flagged.where((F.col("_prev_o").isNull() | (order > F.col("_prev_o")))
                         & F.col("created_at").isNotNull()).drop("_prev_o")


def _fact_of_runs(deliveries: DataFrame) -> DataFrame:
    """Fact rows of written deliveries, each as of the run that follows its load."""
    as_of = F.col("extracted_at") + F.expr("INTERVAL 1 HOUR")
    return M.fact_rows(M.enriched_complaints(M.parsed_deliveries(deliveries), as_of), as_of)


def replay_deltas(raw: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """The rows each replayed daily run writes, tagged with its ``run_stamp``.

    Run k (stamp ``s_k``, ``as_of = s_k + 1 h``) keeps exactly the keys whose
    latest delivery among the rows it sees arrived in load k and is valid:
    such a row is newer than anything the fact holds, while a winner from an
    earlier load was already written by that load's run. So the runs reduce
    to one pass: per key, load and file take the best delivery, compare it with
    the best before it (a running maximum), and enrich the winners with their
    own run's ``as_of``. The window holds one row per key, load and file.

    With ``keys`` (complaint ids) only those complaints are replayed (a semi
    join), so a refresh ranks the deliveries of the keys it touched, not the
    whole raw table.
    """
    return _fact_of_runs(written_deliveries(raw, keys)).withColumn("run_stamp", F.col("extracted_at"))


def fact_after_runs(raw: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """The fact after all replayed runs: ``fact_as_of_runs(replay_deltas(raw, keys))``, without building the rows that later runs replace."""
    later = F.lead("extracted_at").over(Window.partitionBy("complaint_id").orderBy("extracted_at"))
    last = written_deliveries(raw, keys).withColumn("_later", later).where(F.col("_later").isNull()).drop("_later")
    return _fact_of_runs(last).select(*M.FACT_COLUMNS)


def fact_as_of_runs(deltas: DataFrame, through: Column | None = None) -> DataFrame:
    """The fact after the replayed runs up to ``through`` (all runs when None): the latest delta per key."""
    if through is not None:
        deltas = deltas.where(F.col("run_stamp") <= through)
    latest = latest_per_key(deltas, ["complaint_id"], [F.col("run_stamp").desc()])
    return latest.select(*M.FACT_COLUMNS)


def fact_complaints_daily_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay one incremental run per load stamp; each run's writes are stored as their own partition.

    The stored table is the run log of the fact: the fact after run k is the
    newest row per key among partitions up to k, and rerunning the replay
    writes identical partitions.
    """
    store = TableStore.for_session(spark, "fact_replay")
    deltas = replay_deltas(complaint_tables(spark, base_dir).raw)
    store.publish("fct_complaints_runs", deltas.withColumn("run_date", F.to_date("run_stamp")),
                  partition_by="run_date")
    fact = fact_as_of_runs(store.read("fct_complaints_runs"))
    return checked_publish(store, fact, FCT_COMPLAINTS, partition_by="created_month").read(store)


def full_refresh(store: TableStore, t: ComplaintTables) -> None:
    """Replace the stored fact (whatever it held), dimensions and summary; history is left alone.

    All four tables are written and checked first. If one is blocked, an error
    is raised and none of them changes.
    """
    t = t.store_staged()
    written = [
        checked_write(store, t.dim_borough, DIM_BOROUGH),
        checked_write(store, t.dim_complaint_type, DIM_COMPLAINT_TYPE),
        checked_write(store, t.fact, FCT_COMPLAINTS, partition_by="created_month"),
        checked_write(store, t.summary, DASHBOARD_DAILY_SUMMARY),
    ]
    for result in written:
        result.require()
    for result in written:
        store.commit(result.written)


def fact_full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start from a stored incremental fact and history, then fully refresh the gold tables; the stored fact."""
    from civicpulse.plans.history import snapshot_run
    t = complaint_tables(spark, base_dir)
    store = TableStore.for_session(spark, "gold")
    first = t.raw.where(F.col("extracted_at") < F.lit(FIRST_RUN_CUTOFF).cast("timestamp_ntz"))
    incremental_run(store, first, FIRST_RUN_AS_OF).require()
    store.publish("complaint_history", snapshot_run(None, first, FIRST_RUN_AS_OF))
    full_refresh(store, t)
    return store.read("fct_complaints")
