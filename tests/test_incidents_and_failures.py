"""Incidents, drift of the fact and failing rows against plain Python or the check suites."""

import collections
import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from civicpulse.plans import drift, facts, incidents
from civicpulse.plans.inputs import complaint_tables
from civicpulse.session import written_once

STAGED = "complaint_id string, complaint_type string, latitude decimal(18,12), longitude decimal(18,12), created_at timestamp_ntz"


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return os.path.join(data_root, "odd")


def brute_force_incidents(rows):
    rows = [r for r in rows if None not in r]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    by_type = collections.defaultdict(list)
    for i, r in enumerate(rows):
        by_type[r[1]].append(i)
    for same in by_type.values():
        for k, i in enumerate(same):
            for j in same[:k]:
                a, b = rows[i], rows[j]
                if abs(a[2] - b[2]) <= Decimal("0.001") and abs(a[3] - b[3]) <= Decimal("0.001") and abs(a[4] - b[4]) <= dt.timedelta(hours=24):
                    group[root(i)] = root(j)
    members = collections.defaultdict(list)
    for i, r in enumerate(rows):
        members[root(i)].append(r)
    out = set()
    for m in members.values():
        if len(m) > 1:
            first = min(m, key=lambda r: (r[4], r[0].encode()))
            out.add((first[0], first[1], first[2], first[3], len(m), first[4], max(r[4] for r in m)))
    return out


def test_incidents_equal_a_comparison_of_all_pairs(spark, odd):
    rng, start = random.Random(3), dt.datetime(1969, 12, 30)
    rows = [(f"r{i}", rng.choice(["Noise", "Rodent"]), Decimal(rng.randrange(-60, 60)) / 10000, Decimal(rng.randrange(-60, 60)) / 10000,
             start + dt.timedelta(hours=rng.randrange(0, 240))) for i in range(700)]
    # a chain at exactly the limits, one step beyond them, and rows without type or place
    rows += [(f"c{i}", "Chain", Decimal(40) + i * Decimal("0.001"), Decimal(-73) - i * Decimal("0.001"), start + i * dt.timedelta(hours=24)) for i in range(9)]
    rows += [("far", "Chain", Decimal("40.009000000001"), Decimal("-73.008"), start + dt.timedelta(days=8)), ("late", "Chain", Decimal(40), Decimal(-73), start - dt.timedelta(hours=24, microseconds=1))]
    rows += [("n1", None, Decimal(1), Decimal(1), start), ("n2", "Noise", None, Decimal(1), start), ("n3", "Noise", Decimal(1), None, start)]
    made_up = spark.createDataFrame(rows, STAGED)
    expected = brute_force_incidents([tuple(r) for r in made_up.collect()])
    assert {tuple(r) for r in incidents.incidents_of(made_up).collect()} == expected
    assert any(r[0] == "c0" and r[4] == 9 for r in expected)

    both = complaint_tables(spark, odd).raw.unionByName(spark.read.parquet(f"{odd}/complaints_archive.parquet"))
    staged = incidents.staged_complaints(both).select("complaint_id", "complaint_type", "latitude", "longitude", "created_at").collect()
    assert {tuple(r) for r in incidents.incident_groups(spark, odd).collect()} == brute_force_incidents([tuple(r) for r in staged])


def test_drift_names_what_differs(spark, odd):
    rebuilt = written_once(facts.fact_build(complaint_tables(spark, odd).raw), "fact")
    a, b, c = [r[0] for r in rebuilt.select("complaint_id").orderBy("complaint_id").limit(3).collect()]
    kept = rebuilt.where(F.col("complaint_id") != a).withColumns({
        "complaint_id": F.when(F.col("complaint_id") == b, "gone").otherwise(F.col("complaint_id")),
        "status": F.when(F.col("complaint_id") == c, "Lost").otherwise(F.col("status")),
        "is_open": F.when(F.col("complaint_id") == c, ~F.col("is_open")).otherwise(F.col("is_open")),
        "days_since_created": F.lit(0).cast("bigint")})
    got = {r.complaint_id: (r.difference, r.changed_columns) for r in drift.drift_of(kept, rebuilt).collect()}
    assert got == {a: ("missing", None), b: ("missing", None), "gone": ("stale", None), c: ("changed", "status,is_open")}

    report = collections.Counter(r.difference for r in drift.fact_drift_report(spark, odd).collect())
    kept_rows = facts.fact_complaints_daily_replay(spark, odd).count()
    assert rebuilt.count() == kept_rows - report["stale"] + report["missing"]
