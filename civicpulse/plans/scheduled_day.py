"""The whole scheduled day: newly landed files enter the raw table, and every table follows.

The day's raw rows, quarantined files, dimensions, fact, summary, history and the
record of the run become current in one step. A run that stops anywhere leaves
all of them as they were, and the next run does the whole day again. A day that
finds no new file after it was recorded changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from civicpulse.operators.columns import as_of_literal
from civicpulse.plans.contracts import FCT_COMPLAINTS
from civicpulse.plans.facts import checked_publish
from civicpulse.plans.history import snapshot_into_store
from civicpulse.plans.inputs import complaint_tables
from civicpulse.plans.models import DEFAULT_AS_OF
from civicpulse.plans.pipeline import RunLog, nightly_run
from civicpulse.sources.store import TableStore
from civicpulse.sources.tables import RAW_SCHEMA, scan_table
from civicpulse.streaming.landing_loader import DEFAULT_LOAD_AT, load_batch

LOADS, QUARANTINE, RUNS = "raw_loads", "quarantined_files", "scheduled_runs"
DAY_BEFORE = "2025-06-30 06:00:00"


def raw_table(store: TableStore, delivered: DataFrame) -> DataFrame:
    """The raw table: the delivered rows and those that scheduled days have loaded."""
    loaded = store.read(LOADS) if store.exists(LOADS) else store.spark.createDataFrame([], RAW_SCHEMA)
    return delivered.unionByName(loaded)


def load_new_files(store: TableStore, delivered: DataFrame, landed: DataFrame, load_at: str | dt.datetime) -> tuple[int, DataFrame]:
    """Append the records of files not loaded yet; the number of new rows, and the files that can't be read."""
    batch = load_batch(landed, raw_table(store, delivered), load_at)
    rows = store.stage(batch["rows"])
    n_rows = rows.count()
    if n_rows:
        # each load is a partition of its own, also when a day loads twice at one stamp
        store.publish(LOADS, rows, partition_by=F.lit(f"load{len(store.versions(LOADS)) + 1:06d}"), replace=[])
    return n_rows, batch["quarantine"]


def scheduled_day(store: TableStore, delivered: DataFrame, landed: DataFrame, boroughs: DataFrame, types: DataFrame,
                  load_at: str | dt.datetime = DEFAULT_LOAD_AT, as_of: str | dt.datetime = DEFAULT_AS_OF) -> RunLog | None:
    """Run one day against ``store``; what it checked and published, or None if the day was done before.

    Raises :class:`~civicpulse.plans.pipeline.RunStopped` when a check fails; no table changes then.
    """
    with store.together():
        n_rows, unreadable = load_new_files(store, delivered, landed, load_at)
        run_at = as_of_literal(as_of)
        if not n_rows and store.exists(RUNS) and not store.read(RUNS).where(F.col("as_of") == run_at).isEmpty():
            return None
        store.publish(QUARANTINE, unreadable)
        run = nightly_run(store.spark, raw_table(store, delivered), boroughs, types, store, as_of)
        record = store.spark.range(1).select(run_at.alias("as_of"), as_of_literal(load_at).alias("load_at"), F.lit(n_rows).cast("bigint").alias("rows_loaded"))
        store.publish(RUNS, record, partition_by=F.lit(f"run{len(store.versions(RUNS)) + 1:06d}"), replace=[])
    return run


def scheduled_day_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day after the last delivery, on a fact and a history that were stored two days before; the stored fact."""
    t = complaint_tables(spark, base_dir, DAY_BEFORE)
    store = TableStore.for_session(spark, "scheduled-day")
    checked_publish(store, t.fact, FCT_COMPLAINTS, partition_by="created_month").require()
    snapshot_into_store(store, t.raw, DAY_BEFORE)
    scheduled_day(store, t.raw, t.landed, scan_table(spark, base_dir, "borough_lookup"), scan_table(spark, base_dir, "complaint_type_lookup"))
    return store.read("fct_complaints")
