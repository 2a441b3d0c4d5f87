"""Refreshing the gold tables and the history whenever a raw load completes.

The raw table is read as a stream; each micro-batch brings rows of one or more
loads. A load may arrive in several files, in different batches, and an older
load may arrive after a newer one. So a refresh takes the complaints that the new
files deliver and replays all of their loads up to the newest stamp: their fact
rows and history versions replace the stored ones, and the dimensions and the
daily summary are rebuilt. The tables then equal one scheduled run for each load,
in stamp order, whatever the order of arrival.

A progress table of refreshed files and stamps, written after the tables are
published, makes a replayed batch a no-op and lets a restart resume after the
last completed refresh. A refresh that stopped half-way is done again, with the
same result. ``foreachBatch`` runs one batch at a time, so refreshes never overlap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from civicpulse.operators.columns import clean_payload
from civicpulse.plans import models as M
from civicpulse.plans.contracts import DASHBOARD_DAILY_SUMMARY, DIM_BOROUGH, DIM_COMPLAINT_TYPE, FCT_COMPLAINTS
from civicpulse.plans.facts import checked_publish, fact_after_runs, merge_into_fact, plan_merge
from civicpulse.plans.history import HISTORY_COLUMNS, history_backfill, opened_month, raw_state_rows
from civicpulse.session import new_work_dir
from civicpulse.sources.seeds import BOROUGH_SEED, COMPLAINT_TYPE_SEED, read_seed
from civicpulse.sources.store import TableStore
from civicpulse.sources.tables import RAW_SCHEMA, table_path
from civicpulse.streaming.raw_stream import raw_stream

PROGRESS_SCHEMA = "file_path string, extracted_at timestamp_ntz"
HOUR = dt.timedelta(hours=1)


class LoadRefresher:
    """Applies arriving loads to the tables of one store, remembering which files it applied."""

    def __init__(self, spark: SparkSession, raw_path: str, boroughs: DataFrame, types: DataFrame,
                 store: TableStore):
        self.spark = spark
        self.raw_path = raw_path
        self.boroughs = boroughs
        self.types = types
        self.store = store
        self.progress_path = f"{store.root}/_refreshed_loads"

    def progress(self) -> DataFrame:
        try:
            return self.spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], PROGRESS_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Refresh for the stamped rows of ``batch`` (raw columns and ``file_path``) not applied yet."""
        done = self.progress()
        arrivals = self.store.stage(batch.where(F.col("extracted_at").isNotNull())
                                    .select("file_path", "extracted_at").distinct()
                                    .join(done, ["file_path", "extracted_at"], "left_anti"))
        newest = arrivals.agg(F.max("extracted_at")).first()[0]
        if newest is None:
            return
        earlier = done.agg(F.max("extracted_at")).first()[0]
        self.refresh(batch.join(arrivals, ["file_path", "extracted_at"], "left_semi"), max(newest, earlier or newest))
        arrivals.write.mode("append").parquet(self.progress_path)

    def refresh(self, arrived: DataFrame, upto: dt.datetime) -> None:
        """Bring the complaints of ``arrived`` up to the loads stamped no later than ``upto``."""
        as_of = upto + HOUR
        # listed anew at each refresh, as a DataFrame does not see files added after it was made
        raw = self.spark.read.schema(RAW_SCHEMA).parquet(self.raw_path).where(F.col("extracted_at") <= F.lit(upto))
        if self.store.exists("fct_complaints"):
            keys = self._keys(clean_payload(M.base_complaints(arrived)))
            merge_into_fact(self.store, fact_after_runs(raw, keys), keys=keys).require()
        else:
            checked_publish(self.store, fact_after_runs(raw), FCT_COMPLAINTS,
                            partition_by="created_month").require()
        # dimensions from current staging, summary from the stored fact
        staged = self.store.stage(M.staged_complaints(raw).select("borough", "complaint_type"))
        checked_publish(self.store, M.dim_borough(staged, self.boroughs, as_of), DIM_BOROUGH).require()
        checked_publish(self.store, M.dim_complaint_type(staged, self.types, as_of), DIM_COMPLAINT_TYPE).require()
        summary = M.daily_summary(self.store.read("fct_complaints"), self.store.read("dim_borough"),
                                  self.store.read("dim_complaint_type"), as_of)
        checked_publish(self.store, summary, DASHBOARD_DAILY_SUMMARY).require()
        if self.store.exists("complaint_history"):
            keys = self._keys(raw_state_rows(arrived))
            versions = history_backfill(raw, keys).select(*HISTORY_COLUMNS)
            plan = plan_merge(self.store, versions, "complaint_history", part=opened_month(), keys=keys)
            self.store.publish("complaint_history", plan.rewritten, partition_by=opened_month(), replace=plan.touched)
        else:
            self.store.publish("complaint_history", history_backfill(raw).select(*HISTORY_COLUMNS),
                               partition_by=opened_month())

    def _keys(self, rows: DataFrame) -> DataFrame:
        return self.store.stage(rows.select("complaint_id").where(F.col("complaint_id").isNotNull()).distinct())


def refresh_on_arrival(spark: SparkSession, raw_path: str, boroughs: DataFrame, types: DataFrame,
                       store: TableStore, checkpoint: str) -> TableStore:
    """Run (or resume) the refresh stream over the raw table at ``raw_path``."""
    refresher = LoadRefresher(spark, raw_path, boroughs, types, store)
    raw_stream(spark, raw_path).select("*", "_metadata.file_path").writeStream.foreachBatch(refresher) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return store


def refresh_on_arrival_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    work = new_work_dir(spark, "refresh")
    store = TableStore(spark, f"{work}/tables")
    refresh_on_arrival(spark, table_path(base_dir, "complaints_raw"), read_seed(spark, base_dir, BOROUGH_SEED),
                       read_seed(spark, base_dir, COMPLAINT_TYPE_SEED), store, f"{work}/checkpoint")
    return store.read("fct_complaints") if store.exists("fct_complaints") else spark.createDataFrame([], FCT_COMPLAINTS.schema)
