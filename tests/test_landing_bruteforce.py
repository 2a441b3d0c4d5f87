"""Landing pages and approximate reports checked against plain-Python brute force."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civicpulse.plans import analytics, landing
from civicpulse.plans.inputs import complaint_tables
from civicpulse.streaming import landing_loader
from civicpulse.session import new_work_dir
from civicpulse.sources.tables import read_raw


class RepeatedKey(ValueError):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise RepeatedKey(keys)
    return dict(pairs)


def parse_page(content):
    """The page's elements, or None when the file is not a readable page."""
    if content.strip() == "":
        return []
    try:
        page = json.loads(content, object_pairs_hook=_no_repeats)
    except (ValueError, RepeatedKey):
        return None
    if not isinstance(page, list) or not all(isinstance(e, dict) for e in page):
        return None
    return page


def canonical(value) -> str:
    return json.dumps(value, sort_keys=True, ensure_ascii=False)


def profile(elements):
    keys = Counter(canonical(e["unique_key"]) for e in elements if e.get("unique_key"))
    return (len(elements),
            *[sum(1 for e in elements if not e.get(k)) for k in
              ("unique_key", "created_date", "complaint_type", "borough")],
            sum(1 for e in elements for v in e.values() if v == ""),
            sum(1 for n in keys.values() if n > 1))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def landed(folder):
    return pq.read_table(os.path.join(folder, "landed_files.parquet")).to_pylist()


def test_array_rows_and_profiles_match_python(spark, folder):
    files = landed(folder)
    pages = {f["path"]: parse_page(f["content"]) for f in files}
    readable = {p: e for p, e in pages.items() if e is not None}
    expected_rows = Counter((p, i, canonical(e)) for p, es in readable.items() for i, e in enumerate(es))
    got_rows = Counter((r.filename, r.position, canonical(json.loads(r.raw_data)))
                       for r in landing.landed_array_rows(spark, folder).collect())
    assert got_rows == expected_rows
    got = {r.path: tuple(r)[1:] for r in landing.page_quality_profile(spark, folder).collect()}
    assert got == {p: profile(es) for p, es in readable.items()}


def test_loader_appends_exactly_the_unloaded_readable_pages(spark, folder):
    raw_files = {r.filename for r in read_raw(spark, folder).select("filename").distinct().collect()}
    expected = Counter()
    for f in landed(folder):
        elements = parse_page(f["content"])
        if f["path"] not in raw_files and elements:
            expected.update((f["path"], canonical(e)) for e in elements)
    ledger = landing_loader.load_landing(spark, os.path.join(folder, "landed_files.parquet"),
                                         read_raw(spark, folder), new_work_dir(spark, "loader-bf"))
    rows = landing_loader.appended_rows(ledger).collect()
    assert Counter((r.filename, canonical(json.loads(r.raw_data))) for r in rows) == expected
    assert {(r.source_relation, str(r.extracted_at)) for r in rows} == {("S3", "2025-07-02 05:00:00")}


def test_approximate_reports_stay_within_their_bounds(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    t = complaint_tables(spark, sf)
    exact = t.base.select(F.col("created_at").cast("date").alias("created_date"),
                          F.trim("complaint_id").alias("_id")) \
        .where("created_date is not null and _id is not null") \
        .groupBy("created_date").agg(F.count_distinct("_id").alias("exact"))
    approx = analytics.approx_distinct_complaints_by_day(spark, sf).join(exact, "created_date")
    for r in approx.collect():
        bound = 1 if r.exact < 20 else 0.05 * r.exact
        assert abs(r.approx_distinct_complaints - r.exact) <= bound
    hours = {}
    timed = t.fact.where("response_time_hours is not null").join(
        t.dim_complaint_type.select("complaint_type_sk", "category"), "complaint_type_sk")
    for r in timed.select("category", F.col("response_time_hours").cast("double").alias("h")).collect():
        hours.setdefault(r.category, []).append(r.h)
    for r in analytics.approx_response_quantiles_by_category(spark, sf).collect():
        values = hours[r.category]
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * len(values) and at_or_below >= (q - 0.01) * len(values)
