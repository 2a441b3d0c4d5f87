"""Complaint history (SCD Type 2) from the raw table, and reports over it.

The history tracks the raw, uncleaned status, closure, resolution and agency of
each complaint key as it stood after each load. Ways to build it:

* :func:`snapshot_run` applies one run to a history DataFrame;
* :func:`plan_snapshot` / :func:`snapshot_into_store` apply one run to a
  stored history partitioned by the month versions open in, rewriting only
  the run's month and the months of the versions it closes (the nightly step);
* :func:`history_backfill` computes the result of one run per load stamp in a
  single pass: the state a run sees is the running maximum of the delivery
  order per key, so versions open exactly where that maximum changes its
  tracked values. The window runs over one row per key, load and file, so its
  size per key is bounded by the number of files, not by how often a file
  repeats a key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from civicpulse.functions.casts import strict_timestamp
from civicpulse.functions.text import blank_to_null, clean_title
from civicpulse.operators.columns import as_of_literal, json_text_fields, lifecycle_flags
from civicpulse.operators.incremental import scd2_snapshot, version_id
from civicpulse.operators.relational import latest_per_key
from civicpulse.plans.inputs import complaint_tables

TRACKED = ("status", "closed_at", "resolution_description", "resolution_updated_at", "agency_code")
HISTORY_COLUMNS = ("complaint_id", *TRACKED, "scd_id", "updated_at", "valid_from", "valid_to")


def run_time(stamp: Column) -> Column:
    """A snapshot run's time: one hour after the load stamp it follows."""
    return stamp + F.expr("INTERVAL 1 HOUR")


def raw_state_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with their key (untrimmed text; NULL when absent or JSON null) and the six raw
    tracked fields. Consumers drop NULL keys after ranking (see ``latest_per_key``)."""
    p = json_text_fields(F.col("raw_data"), ["unique_key", "status", "closed_date", "resolution_description",
                                             "resolution_action_updated_date", "agency"])
    rows = raw.select(p.alias("_p"), "filename", "extracted_at", "raw_data", "source_relation")
    return rows.select(
        F.col("_p.unique_key").alias("complaint_id"),
        F.col("_p.status").alias("status"),
        strict_timestamp(F.col("_p.closed_date")).alias("closed_at"),
        F.col("_p.resolution_description").alias("resolution_description"),
        strict_timestamp(F.col("_p.resolution_action_updated_date")).alias("resolution_updated_at"),
        F.col("_p.agency").alias("agency_code"),
        "filename", "extracted_at", "raw_data", "source_relation",
    )


def _delivery_order() -> list[Column]:
    return [F.col("filename").desc_nulls_last(), F.col("extracted_at").desc_nulls_last(),
            F.col("raw_data").desc_nulls_last(), F.col("source_relation").desc_nulls_last()]


def latest_raw_state_of(raw: DataFrame) -> DataFrame:
    """The newest delivered raw state per key: greatest file name, then load stamp, then text."""
    latest = latest_per_key(raw_state_rows(raw), ["complaint_id"], _delivery_order(), drop_null_keys=True)
    return latest.select("complaint_id", *TRACKED)


def latest_raw_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_raw_state_of(complaint_tables(spark, base_dir).raw)


def snapshot_run(history: DataFrame | None, raw: DataFrame, run_at: str | dt.datetime) -> DataFrame:
    """One snapshot run at ``run_at`` over the raw rows it can see."""
    return scd2_snapshot(history, latest_raw_state_of(raw), "complaint_id", TRACKED, as_of_literal(run_at))


def history_backfill(raw: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """The history after one snapshot run per distinct load stamp, in stamp order.

    Run k sees the rows with ``extracted_at <= s_k`` and runs at ``s_k + 1 hour``.
    With ``keys`` only the versions of those complaints are built.
    """
    rows = raw_state_rows(raw).where(F.col("extracted_at").isNotNull())
    if keys is not None:
        rows = rows.join(keys, "complaint_id", "left_semi")
    # best delivery of each key within each file of a load; rows joined to keys are already shuffled or few
    per_file = latest_per_key(rows, ["complaint_id", "extracted_at", "filename"], _delivery_order(),
                              drop_null_keys=["complaint_id"], small_groups=keys is None)
    # files and stamps differ now, so the record texts are not needed to order the rows; a load's greatest file comes first
    per_file = per_file.withColumn("_o", F.struct("filename", "extracted_at"))
    before = Window.partitionBy("complaint_id").orderBy("extracted_at", F.col("filename").desc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    prev_best = F.max("_o").over(before)
    tracked_struct = F.struct(*[F.col(c) for c in TRACKED])
    staged = per_file.select("complaint_id", "extracted_at", "_o", tracked_struct.alias("_t"),
                             prev_best.alias("_prev_o"))
    # the state after this load changes only when this load delivers a new greatest row
    winners = staged.where(F.col("_prev_o").isNull() | (F.col("_o") > F.col("_prev_o")))
    w2 = Window.partitionBy("complaint_id").orderBy("extracted_at")
    prev_state = F.lag("_t").over(w2)
    versions = winners.select("complaint_id", "extracted_at", "_t", prev_state.alias("_prev_t")) \
        .where(F.col("_prev_t").isNull() | ~F.col("_t").eqNullSafe(F.col("_prev_t")))
    opened = run_time(F.col("extracted_at"))
    nxt = F.lead(opened).over(Window.partitionBy("complaint_id").orderBy("extracted_at"))
    return versions.select(
        "complaint_id", *[F.col("_t").getField(c).alias(c) for c in TRACKED],
        version_id(F.col("complaint_id"), opened).alias("scd_id"),
        opened.alias("updated_at"), opened.alias("valid_from"), nxt.alias("valid_to"))


def opened_month(valid_from: Column | None = None) -> Column:
    """The partition of a history version: the month it opened (it never changes afterwards)."""
    return F.date_format(F.trunc((valid_from if valid_from is not None else F.col("valid_from")).cast("date"),
                                 "month"), "yyyy-MM-dd")


@dataclass
class SnapshotPlan:
    """One snapshot run against a stored history, limited to the months it touches."""
    touched: list[str] | None   # months rewritten (None: the whole table is new)
    rewritten: DataFrame        # new contents of the touched months
    candidate: DataFrame        # the whole history as it will read after publishing


def plan_snapshot(store, raw: DataFrame, run_at: str | dt.datetime, name: str = "complaint_history",
                  keys: DataFrame | None = None) -> SnapshotPlan:
    """Plan one snapshot run on a stored history so that it rewrites only the months it touches.

    New versions open in the run's month; a closed version stays in the month
    it opened. So a run rewrites the run's month and the months holding the
    open versions of keys whose state changed; closed history elsewhere is
    carried over untouched. ``keys`` (a one-column DataFrame of keys) limits
    the run to keys delivered since the last run, so only their raw rows are
    ranked; without it every key is compared.
    """
    rows = raw if keys is None else raw_state_rows(raw).join(keys, "complaint_id", "left_semi") \
        .select("raw_data", "filename", "extracted_at", "source_relation")
    state = latest_raw_state_of(rows)
    t = as_of_literal(run_at)
    if not store.exists(name):
        first = scd2_snapshot(None, state, "complaint_id", TRACKED, t).select(*HISTORY_COLUMNS)
        return SnapshotPlan(None, first, first)
    history = store.read(name)
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    current = history.where(F.col("valid_to").isNull()).select(
        F.col("complaint_id").alias("_k"), *[F.col(c).alias(f"_o_{c}") for c in TRACKED],
        opened_month().alias("_month"))
    # stored, as the steps below read these few rows several times and each time would rank all raw rows again
    changed = store.stage(state.join(current, F.col("complaint_id") == F.col("_k"), "left").where(F.col("_k").isNull() | ~same)
                          .select("complaint_id", *TRACKED, "_month"))
    months = {r[0] for r in changed.where(F.col("_month").isNotNull()).select("_month").distinct().collect()}
    months.add(dt.datetime.fromisoformat(str(run_at)).strftime("%Y-%m-01"))
    touched = sorted(months)  # one row per month reaches the driver
    updated = store.stage(scd2_snapshot(store.read(name, parts=touched), changed.select("complaint_id", *TRACKED),
                                        "complaint_id", TRACKED, t).select(*HISTORY_COLUMNS))
    untouched = [m for m in store.partitions(name) if m not in months]
    return SnapshotPlan(touched, updated, store.read(name, parts=untouched).unionByName(updated))


def publish_snapshot(store, plan: SnapshotPlan, name: str = "complaint_history") -> str:
    return store.publish(name, plan.rewritten, partition_by=opened_month(), replace=plan.touched)


def snapshot_into_store(store, raw: DataFrame, run_at: str | dt.datetime, name: str = "complaint_history",
                        keys: DataFrame | None = None) -> str:
    """Apply one snapshot run to a stored history (see :func:`plan_snapshot`)."""
    return publish_snapshot(store, plan_snapshot(store, raw, run_at, name, keys), name)


def complaint_history_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the history as one run per load stamp, store it, and return the stored table."""
    from civicpulse.sources.store import TableStore
    store = TableStore.for_session(spark, "history")
    store.publish("complaint_history", history_backfill(complaint_tables(spark, base_dir).raw))
    return store.read("complaint_history")


def status_transitions_of(history: DataFrame) -> DataFrame:
    """Counts of (previous status, status, first version?) over consecutive versions per key."""
    w = Window.partitionBy("complaint_id").orderBy("valid_from")
    steps = history.select(F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"),
                           (F.row_number().over(w) == 1).alias("is_first"))
    return steps.groupBy("from_status", "to_status", "is_first").agg(F.count(F.lit(1)).alias("transitions"))


def complaint_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_transitions_of(history_backfill(complaint_tables(spark, base_dir).raw))


def reopened_of(history: DataFrame) -> DataFrame:
    """Keys with a closed version later followed by one without a closing time."""
    w = Window.partitionBy("complaint_id").orderBy("valid_from")
    after = w.rowsBetween(1, Window.unboundedFollowing)
    v = history.select(
        "complaint_id", "closed_at", "valid_from",
        # valid_from of the first later version with no closing time
        F.min(F.when(F.col("closed_at").isNull(), F.col("valid_from"))).over(after).alias("_reopen_at"),
    )
    candidates = v.where(F.col("closed_at").isNotNull() & F.col("_reopen_at").isNotNull())
    first = candidates.groupBy("complaint_id").agg(
        F.min_by(F.struct("closed_at", "_reopen_at"), F.col("valid_from")).alias("_f"))
    counts = history.groupBy("complaint_id").agg(F.count(F.lit(1)).alias("versions"))
    return first.join(counts, "complaint_id", "inner").select(
        "complaint_id", F.col("_f.closed_at").alias("first_closed_at"),
        F.col("_f._reopen_at").alias("reopened_at"), "versions")


def reopened_complaints(spark: SparkSession, base_dir: str) -> DataFrame:
    return reopened_of(history_backfill(complaint_tables(spark, base_dir).raw))


def history_integrity_of(history: DataFrame) -> DataFrame:
    """one_open_version, no_overlap, valid_to_after_from and unique_scd_id, as check results."""
    per_key = history.groupBy("complaint_id").agg(F.count_if(F.col("valid_to").isNull()).alias("_open"))
    one_open = per_key.agg(F.count_if(F.col("_open") != 1).alias("failures"))
    # Overlapping pairs by a sweep over start and end events per key: each start meets as
    # many overlapping partners as intervals are active just before it (ends sort before
    # starts at the same instant, as intervals are half-open). No pairs are materialised.
    # Empty and reversed intervals overlap nothing; valid_to_after_from reports them.
    spans = history.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    starts = spans.select("complaint_id", F.col("valid_from").alias("_t"), F.lit(1).alias("_d"))
    ends = spans.where(F.col("valid_to").isNotNull()) \
        .select("complaint_id", F.col("valid_to").alias("_t"), F.lit(-1).alias("_d"))
    w = Window.partitionBy("complaint_id").orderBy("_t", "_d").rowsBetween(Window.unboundedPreceding, -1)
    events = starts.unionByName(ends).withColumn("_active", F.coalesce(F.sum("_d").over(w), F.lit(0)))
    overlaps = events.agg(F.coalesce(F.sum(F.when(F.col("_d") == 1, F.col("_active"))), F.lit(0)).alias("failures"))
    bad_span = history.agg(F.count_if(F.col("valid_to") <= F.col("valid_from")).alias("failures"))
    dup_ids = history.groupBy("scd_id").agg(F.count(F.lit(1)).alias("_n")) \
        .agg(F.count_if(F.col("_n") > 1).alias("failures"))
    parts = [(one_open, "one_open_version"), (overlaps, "no_overlap"), (bad_span, "valid_to_after_from"),
             (dup_ids, "unique_scd_id")]
    out = None
    for df, name in parts:
        df = df.select(F.lit(name).alias("check_name"), F.col("failures").cast("bigint").alias("failures"))
        out = df if out is None else out.unionByName(df)
    return out.select("check_name", "failures", F.lit("error").alias("severity"),
                      F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))


def history_integrity_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return history_integrity_of(history_backfill(complaint_tables(spark, base_dir).raw))


def status_dwell_of(history: DataFrame) -> DataFrame:
    """Hours complaints spend in each (raw) status, from consecutive history versions.

    A closed version's dwell is ``valid_to - valid_from``; open versions are
    counted but have no dwell yet. Per status: versions, closed versions, and
    the mean, median and maximum dwell hours of the closed ones.
    """
    hours = F.timestamp_diff("MICROSECOND", F.col("valid_from"), F.col("valid_to")) / F.lit(3_600_000_000)
    rows = history.select("status", hours.cast("double").alias("_hours"))
    return rows.groupBy("status").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count("_hours").alias("closed_versions"),
        F.avg("_hours").alias("mean_hours"),
        F.percentile("_hours", 0.5).alias("median_hours"),
        F.max("_hours").alias("max_hours"))


def status_dwell_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_dwell_of(history_backfill(complaint_tables(spark, base_dir).raw))


def open_backlog_of(history: DataFrame, run_times: DataFrame) -> DataFrame:
    """Open complaints per agency at each of ``run_times`` (one column, ``snapshot_at``), as recorded then.

    Versions become events, +1 where an open one begins and -1 where it ends,
    added up by agency and time before they are put in order. An agency's count
    holds until its next event, so each count is repeated for the run times up
    to there; versions are never joined to run times.
    """
    is_open = lifecycle_flags("_status")["is_open"]
    versions = history.withColumn("_status", clean_title(F.col("status"))).where(is_open) \
        .select(blank_to_null(F.col("agency_code")).alias("agency_code"), "valid_from", "valid_to")
    events = versions.select("agency_code", F.explode(F.array(
        F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("change")))).alias("e")).where(F.col("e.at").isNotNull())
    changes = events.groupBy("agency_code", F.col("e.at").alias("at")).agg(F.sum("e.change").alias("change"))
    # one row for each scheduled run, whatever the size of the tables
    runs = run_times.distinct().withColumns({"run": F.row_number().over(Window.orderBy("snapshot_at")),
                                             "last": F.count(F.lit(1)).over(Window.partitionBy()).cast("int")})
    by_agency = Window.partitionBy("agency_code").orderBy("run")
    counts = changes.join(runs, F.col("at") == F.col("snapshot_at")).select(
        "agency_code", "run", "last", F.sum("change").over(by_agency).alias("open_complaints"), F.lead("run").over(by_agency).alias("next"))
    held = counts.where(F.col("open_complaints") > 0).select(
        "agency_code", "open_complaints", F.explode(F.sequence(F.col("run"), F.coalesce(F.col("next") - 1, F.col("last")))).alias("run"))
    return held.join(runs, "run").select("snapshot_at", "agency_code", "open_complaints")


def open_backlog_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The backlog at every past load, from the complaint history."""
    raw = complaint_tables(spark, base_dir).raw
    stamps = raw.select("extracted_at").where(F.col("extracted_at").isNotNull()).distinct()
    return open_backlog_of(history_backfill(raw), stamps.select(run_time(F.col("extracted_at")).alias("snapshot_at")))
