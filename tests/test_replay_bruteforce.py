"""The one-pass replays equal a brute-force, load-by-load replay computed in DuckDB.

For every load stamp s, in order, DuckDB stages the raw rows loaded up to s
with the reference SQL and the loop applies the run: the fact keeps rows
loaded after its newest stamp and upserts them by id; the history compares the
newest raw state per key with its open versions.
"""

import datetime as dt
import os
from collections import Counter

import pytest

from compare import duck, norm
from civicpulse.plans import history
from civicpulse.plans.reference_sql import sql_text
from civicpulse.sources.tables import read_raw

AS_OF_DATE = "DATE '2025-07-02'"
AS_OF_TS = "TIMESTAMP '2025-07-02 06:00:00'"


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def stamps(sf_dir):
    con = duck(sf_dir)
    return [r[0] for r in con.sql("SELECT DISTINCT extracted_at FROM complaints_raw WHERE extracted_at IS NOT NULL "
                                  "ORDER BY 1").fetchall()]


def test_history_matches_load_by_load(spark, sf_dir, stamps):
    con = duck(sf_dir)
    tracked = ["status", "closed_at", "resolution_description", "resolution_updated_at", "agency_code"]
    versions: dict[str, list[list]] = {}
    for s in stamps:
        run = s + dt.timedelta(hours=1)
        state = con.sql(sql_text("latest_raw_state").replace(
            "FROM complaints_raw)", f"FROM complaints_raw WHERE extracted_at <= TIMESTAMP '{s}')")).fetchall()
        for key, *values in state:
            open_version = versions.get(key, [None])[-1]
            if open_version is None or open_version[:5] != values:
                if open_version is not None:
                    open_version[6] = run
                versions.setdefault(key, []).append(values + [run, None])
    expected = Counter(tuple(norm(x) for x in [k, *v[:5], v[5], v[5], v[6]])
                       for k, vs in versions.items() for v in vs)
    got = history.history_backfill(read_raw(spark, sf_dir)) \
        .select("complaint_id", *tracked, "updated_at", "valid_from", "valid_to")
    assert Counter(tuple(norm(x) for x in r) for r in got.collect()) == expected


def test_history_reports_match_python(spark, sf_dir):
    hist = history.history_backfill(read_raw(spark, sf_dir)).cache()
    per_key: dict[str, list] = {}
    for r in hist.collect():
        per_key.setdefault(r.complaint_id, []).append(r)
    transitions, reopened = Counter(), {}
    for key, versions in per_key.items():
        versions.sort(key=lambda v: v.valid_from)
        for i, v in enumerate(versions):
            transitions[(versions[i - 1].status if i else None, v.status, i == 0)] += 1
        for i, v in enumerate(versions):
            later_open = [w for w in versions[i + 1:] if w.closed_at is None]
            if v.closed_at is not None and later_open:
                reopened[key] = (v.closed_at, later_open[0].valid_from, len(versions))
                break
    got = Counter({(r.from_status, r.to_status, r.is_first): r.transitions
                   for r in history.status_transitions_of(hist).collect()})
    assert got == transitions
    got_reopened = {r.complaint_id: (r.first_closed_at, r.reopened_at, r.versions)
                    for r in history.reopened_of(hist).collect()}
    assert got_reopened == reopened
