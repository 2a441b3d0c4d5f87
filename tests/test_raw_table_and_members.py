"""Compaction, the member log and the archive backfill on the odd tables."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from civicpulse.plans import backfill, history, members, raw_table
from civicpulse.plans.inputs import complaint_tables
from civicpulse.plans.models import staged_complaints
from civicpulse.sources.store import TableStore


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return os.path.join(data_root, "odd")


def rows(df):
    return collections.Counter(map(str, df.collect()))


def test_compaction_loses_nothing_and_reads_single_complaints(spark, odd):
    raw = complaint_tables(spark, odd).raw
    store = TableStore.for_session(spark, "compaction")
    raw_table.compact(store, raw)
    kept, archived = store.read(raw_table.RAW), store.read(raw_table.ARCHIVE)
    assert rows(kept) + rows(archived) == rows(raw)
    assert rows(staged_complaints(kept)) == rows(staged_complaints(raw))
    assert rows(history.latest_raw_state_of(kept)) == rows(history.latest_raw_state_of(raw))
    assert store.read(raw_table.FILES).count() == raw.select("filename").distinct().count()

    keys = [r[0] for r in kept.select(raw_table.complaint_key()).limit(2).collect()]
    found = raw_table.deliveries_of(store, keys)
    assert found.count() == 2 and len(found.inputFiles()) < len(kept.inputFiles()) / 10

    raw_table.compact(store)
    assert rows(store.read(raw_table.RAW)) == rows(kept) and rows(store.read(raw_table.ARCHIVE)) == rows(archived)


def test_member_log_equals_the_members_after_each_load(spark, odd):
    raw = complaint_tables(spark, odd).raw.where("extracted_at is not null")
    stamps = sorted(r[0] for r in raw.select("extracted_at").distinct().collect())
    few = [*stamps[:3], stamps[len(stamps) // 2]]
    raw = raw.where(F.col("extracted_at").isin(few)).persist()
    expected, before = set(), {}
    for stamp in few:
        staged = staged_complaints(raw.where(F.col("extracted_at") <= F.lit(stamp))).select("borough", "complaint_type").collect()
        now = collections.Counter((d, r[d]) for r in staged for d in members.DIMENSIONS if r[d] not in (None, "Unknown"))
        expected |= {(stamp, *m, "added", now[m]) for m in now if m not in before} | {(stamp, *m, "removed", 0) for m in before if m not in now}
        before = now
    assert {tuple(r) for r in members.member_log(members.member_changes(raw)).collect()} == expected


def test_members_leave_when_their_last_complaint_changes(spark):
    made_up = [("1", "Bronx", 1, 1), ("2", "Bronx", 2, 1), ("1", "Queens", 3, 1), ("2", "Queens", 4, None), ("3", "Bronx", 5, 1)]
    raw = spark.createDataFrame(
        [(f'{{"unique_key": "{k}", "borough": "{b}"' + (', "created_date": "2025-01-01T00:00:00"' if ok else "") + "}", f"f{at}", f"2025-01-0{at}", "S3") for k, b, at, ok in made_up],
        "raw_data string, filename string, extracted_at string, source_relation string").withColumn("extracted_at", F.col("extracted_at").cast("timestamp_ntz"))
    log = members.member_log(members.member_changes(raw)).orderBy("extracted_at", "member").collect()
    assert [(r.extracted_at.day, r.member, r.change, r.complaints) for r in log] == [(1, "Bronx", "added", 1), (3, "Queens", "added", 1), (4, "Bronx", "removed", 0), (5, "Bronx", "added", 1)]


def test_backfill_adds_archived_complaints_once(spark, odd):
    summary = backfill.archive_backfill(spark, odd)
    t = complaint_tables(spark, odd)
    archive = staged_complaints(spark.read.parquet(f"{odd}/complaints_archive.parquet"))
    ids = t.staged.select("complaint_id").union(archive.select("complaint_id")).distinct().count()
    assert summary.agg(F.sum("total_complaints")).first()[0] == ids > t.staged.count()
