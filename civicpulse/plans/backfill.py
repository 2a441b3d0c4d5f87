"""Adding archived complaints to the stored tables.

A scheduled run takes only rows loaded after the newest one of the stored fact, so
it would pass over an archive. The backfill adds the complaints that the fact
lacks, whenever they were loaded, and never changes the ones it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from civicpulse.plans import models as M
from civicpulse.plans.contracts import DASHBOARD_DAILY_SUMMARY, DIM_BOROUGH, DIM_COMPLAINT_TYPE, FCT_COMPLAINTS
from civicpulse.plans.facts import checked_publish, merge_into_fact
from civicpulse.plans.inputs import complaint_tables
from civicpulse.sources.store import TableStore
from civicpulse.sources.tables import RAW_COLUMNS, scan_table


def backfill(store: TableStore, staged: DataFrame, archive: DataFrame, boroughs: DataFrame, types: DataFrame,
             as_of: str | dt.datetime = M.DEFAULT_AS_OF) -> None:
    """Add the complaints of the raw rows ``archive`` to the stored fact and rebuild dimensions and summary.

    ``staged`` holds the current staged complaints. Only creation months with
    added complaints are written. The tables change together or not at all.
    """
    archived = store.stage(M.staged_complaints(archive))
    members = staged.select("borough", "complaint_type").unionByName(archived.select("borough", "complaint_type"))
    with store.together():
        lacking = M.fact_rows(M.enriched_complaints(archived, as_of), as_of).join(store.read("fct_complaints").select("complaint_id"), "complaint_id", "left_anti")
        merge_into_fact(store, lacking.select(*M.FACT_COLUMNS)).require()
        checked_publish(store, M.dim_borough(members, boroughs, as_of), DIM_BOROUGH).require()
        checked_publish(store, M.dim_complaint_type(members, types, as_of), DIM_COMPLAINT_TYPE).require()
        summary = M.daily_summary(store.read("fct_complaints"), store.read("dim_borough"), store.read("dim_complaint_type"), as_of)
        checked_publish(store, summary, DASHBOARD_DAILY_SUMMARY).require()


def archive_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add the archived half-year to a fact built from the raw table; the daily summary over both."""
    t = complaint_tables(spark, base_dir).store_staged()
    store = TableStore.for_session(spark, "backfill")
    checked_publish(store, t.fact, FCT_COMPLAINTS, partition_by="created_month").require()
    backfill(store, t.staged, scan_table(spark, base_dir, "complaints_archive", RAW_COLUMNS), t.boroughs, t.complaint_types)
    return store.read("dashboard_daily_summary")
