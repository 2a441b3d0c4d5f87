"""The scheduled transformation run, end to end.

Order: source freshness (reported, never blocking), staging and enriched views
(their checks are reported), lookups (validated; a bad lookup stops the run),
dimensions, fact (merged into the stored fact, or built on the first run),
daily summary, and the history last. Each published table's data tests run
before it is published; an error-severity failure stops the run and leaves
that table and every later one at its previous version. Warn-level checks
never stop it.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from civicpulse.operators import quality as Q
from civicpulse.plans import checks as C
from civicpulse.plans import models as M
from civicpulse.plans.audits import freshness_report
from civicpulse.plans.contracts import DASHBOARD_DAILY_SUMMARY, DIM_BOROUGH, DIM_COMPLAINT_TYPE, FCT_COMPLAINTS
from civicpulse.plans.facts import checked_publish, plan_merge
from civicpulse.plans.history import history_integrity_of, plan_snapshot, publish_snapshot
from civicpulse.operators.incremental import newer_than_target
from civicpulse.sources.seeds import BOROUGH_SEED, COMPLAINT_TYPE_SEED
from civicpulse.sources.store import TableStore
from civicpulse.sources.tables import read_raw

log = logging.getLogger(__name__)


class RunStopped(RuntimeError):
    """An error-severity check failed; later steps did not run."""


@dataclass
class RunLog:
    freshness: list = field(default_factory=list)
    checks: dict[str, list] = field(default_factory=dict)
    contract_notes: dict[str, list] = field(default_factory=dict)
    published: list[str] = field(default_factory=list)
    stopped_at: str | None = None


def _gate(name: str, results: DataFrame, run: RunLog) -> None:
    rows = [tuple(r) for r in results.collect()]  # one row per check
    run.checks[name] = rows
    failed = [r[0] for r in rows if r[-1] == "fail"]
    if failed:
        run.stopped_at = name
        raise RunStopped(f"{name}: {failed}")


def _publish(store: TableStore, name: str, df: DataFrame, contract: Q.TableContract, run: RunLog,
             partition_by: str | None = None, replace: list[str] | None = None) -> None:
    result = checked_publish(store, df, contract, name, partition_by, replace)
    run.contract_notes[name] = result.violations
    if not result.published:
        run.stopped_at = name
        raise RunStopped(f"{name}: {result.violations}")
    run.published.append(name)


def nightly_run(spark: SparkSession, raw: DataFrame, boroughs_raw: DataFrame, types_raw: DataFrame,
                store: TableStore, as_of: str | dt.datetime = M.DEFAULT_AS_OF) -> RunLog:
    """One scheduled run against ``store``; returns what it checked and published."""
    run = RunLog()
    run.freshness = [tuple(r) for r in freshness_report(raw, as_of).collect()]
    log.info("source freshness: %s", run.freshness)

    # Staging feeds the checks, both dimensions and the fact: parse and deduplicate the raw
    # JSON once per run and read the written snapshot in every branch.
    snapshot = f"{store.root}/_runs/staged-{dt.datetime.now():%Y%m%dT%H%M%S%f}"
    M.staged_complaints(raw).write.parquet(snapshot)
    staged = spark.read.parquet(snapshot)
    enriched = M.enriched_complaints(staged, as_of)
    staged.createOrReplaceTempView("stg_complaints")
    enriched.createOrReplaceTempView("int_complaints_enriched")
    boroughs = read_seed_from(boroughs_raw, BOROUGH_SEED)
    types = read_seed_from(types_raw, COMPLAINT_TYPE_SEED)
    # views are not published tables: their checks are reported with the run
    run.checks["stg_complaints"] = [tuple(r) for r in Q.run_checks(staged, C.staging_suite(boroughs)).collect()]
    run.checks["int_complaints_enriched"] = [tuple(r) for r in Q.run_checks(enriched, C.enriched_suite()).collect()]

    dim_b = M.dim_borough(staged, boroughs, as_of)
    dim_t = M.dim_complaint_type(staged, types, as_of)
    _gate("dim_borough", Q.run_checks(dim_b, C.dim_borough_suite(boroughs)), run)
    _publish(store, "dim_borough", dim_b, DIM_BOROUGH, run)
    _gate("dim_complaint_type", Q.run_checks(dim_t, C.dim_type_suite()), run)
    _publish(store, "dim_complaint_type", dim_t, DIM_COMPLAINT_TYPE, run)

    rows = M.fact_rows(enriched, as_of)
    dims_b, dims_t = store.read("dim_borough"), store.read("dim_complaint_type")
    if store.exists("fct_complaints"):
        plan = plan_merge(store, newer_than_target(rows, store.read("fct_complaints")))
        _gate("fct_complaints", Q.run_checks(plan.candidate, C.fact_suite(dims_b, dims_t, enriched)), run)
        _publish(store, "fct_complaints", plan.rewritten, FCT_COMPLAINTS, run, "created_month", plan.touched)
    else:
        _gate("fct_complaints", Q.run_checks(rows, C.fact_suite(dims_b, dims_t, enriched)), run)
        _publish(store, "fct_complaints", rows, FCT_COMPLAINTS, run, "created_month")

    summary = M.daily_summary(store.read("fct_complaints"), dims_b, dims_t, as_of)
    _gate("dashboard_daily_summary", Q.run_checks(summary, C.summary_suite()), run)
    _publish(store, "dashboard_daily_summary", summary, DASHBOARD_DAILY_SUMMARY, run)

    snapshot = plan_snapshot(store, raw, as_of)
    _gate("complaint_history", history_integrity_of(snapshot.candidate), run)
    publish_snapshot(store, snapshot)
    run.published.append("complaint_history")
    return run


def read_seed_from(df: DataFrame, spec) -> DataFrame:
    from civicpulse.sources.seeds import load_seed
    return load_seed(df, spec)


def published_counts(store: TableStore, names: list[str]) -> DataFrame:
    """(table_name, row_count) of the current version of each named table."""
    spark = store.spark
    rows = []
    for name in names:
        if store.exists(name):
            rows.append((name, store.read(name).count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


PUBLISHED_TABLES = ["dim_borough", "dim_complaint_type", "fct_complaints", "dashboard_daily_summary",
                    "complaint_history"]


def nightly_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """First scheduled run over all raw rows into an empty store; one row per published table."""
    from civicpulse.session import new_work_dir
    from civicpulse.sources.tables import scan_table
    store = TableStore(spark, new_work_dir(spark, "nightly"))
    try:
        run = nightly_run(spark, read_raw(spark, base_dir), scan_table(spark, base_dir, "borough_lookup"),
                          scan_table(spark, base_dir, "complaint_type_lookup"), store)
        log.info("nightly run published %s; contract notes %s", run.published, run.contract_notes)
    except RunStopped as stop:
        log.warning("nightly run stopped: %s", stop)
    return published_counts(store, PUBLISHED_TABLES)


def fact_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data tests of the incrementally merged fact against its second run's dimensions and enriched rows."""
    from civicpulse.plans.facts import fact_complaints_incremental_merge
    from civicpulse.plans.inputs import complaint_tables
    fact = fact_complaints_incremental_merge(spark, base_dir)
    t = complaint_tables(spark, base_dir).store_staged()
    return Q.run_checks(fact, C.fact_suite(t.dim_borough, t.dim_complaint_type, t.enriched))
