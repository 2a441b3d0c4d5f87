"""Reconciliation, backlog and recurring locations against plain Python on the odd tables."""

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from civicpulse.operators.columns import OPEN_STATUSES
from civicpulse.plans import facts, history, locations, reconciliation
from civicpulse.plans.inputs import complaint_tables
from civicpulse.session import written_once


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return os.path.join(data_root, "odd")


def test_a_row_missing_from_the_fact_is_lost(spark, odd):
    raw = complaint_tables(spark, odd).raw
    fact = written_once(facts.fact_build(raw), "fact")
    gone = [r[0] for r in fact.select("complaint_id").orderBy("complaint_id").limit(3).collect()]
    rows = reconciliation.reconciliation_report(raw, fact.where(~F.col("complaint_id").isin(gone))).collect()
    assert sum(r.lost for r in rows) == 3 and sum(r.published for r in rows) == fact.count() - 3
    assert all(r.raw_rows == sum(r[name] for name in reconciliation.OUTCOMES) for r in rows)
    assert sum(r.raw_rows for r in rows) == raw.count()


def test_backlog_equals_a_count_at_each_run(spark, odd):
    got = {(r.snapshot_at, r.agency_code): r.open_complaints for r in history.open_backlog_over_time(spark, odd).collect()}
    raw = complaint_tables(spark, odd).raw
    runs = sorted(r[0] + dt.timedelta(hours=1) for r in raw.select("extracted_at").distinct().collect() if r[0])
    expected = collections.Counter()
    for v in history.history_backfill(raw).collect():
        status = (v.status or "").strip(" ").title()
        if status in OPEN_STATUSES or v.closed_at is None:
            for t in runs:
                if v.valid_from <= t and (v.valid_to is None or v.valid_to > t):
                    expected[t, (v.agency_code or "").strip(" ") or None] += 1
    assert got == expected


def brute_force(rows, span):
    groups = collections.defaultdict(list)
    for address, borough, kind, at in rows:
        if address is not None and kind is not None:
            groups[address.upper(), borough, kind].append(at)
    out = set()
    for key, times in groups.items():
        counts = [(sum(t - span < u <= t for u in times), t) for t in times]
        most = max(n for n, _ in counts)
        if most >= 3:
            out.add((*key, len(times), most, min(t for n, t in counts if n == most)))
    return out


def test_recurring_locations(spark, odd):
    week, start = dt.timedelta(hours=168), dt.datetime(1969, 12, 30)
    edges = [start, start + week, start + week - dt.timedelta(microseconds=1), start + 2 * week, start + 2 * week]
    rows = [("1 Main St", None, "Noise", t) for t in edges] + [("1 MAIN ST", "Bronx", "Noise", t) for t in edges[:3]] + \
        [("2 Ave", "Bronx", "Rodent", start + i * week / 2) for i in range(9)] + [(None, None, "Noise", start)] * 4 + [("3 Rd", None, None, start)] * 4
    made_up = spark.createDataFrame(rows, "incident_address string, borough string, complaint_type string, created_at timestamp_ntz")
    assert {tuple(r) for r in locations.repeat_locations_of(made_up).collect()} == brute_force(rows, week)

    got = {tuple(r) for r in locations.repeat_location_complaints(spark, odd).collect()}
    both = complaint_tables(spark, odd).raw.unionByName(spark.read.parquet(f"{odd}/complaints_archive.parquet"))
    staged = locations.staged_complaints(both).select("incident_address", "borough", "complaint_type", "created_at").collect()
    assert got and got == brute_force([tuple(r) for r in staged], week)
