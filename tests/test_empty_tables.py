"""Jobs over a raw table without rows return an empty table with their usual columns."""

import os

import pytest

from civicpulse.plans import analytics, history, learning, locations, members, raw_table, reconciliation
from civicpulse.streaming import refresh

JOBS = [learning.resolution_time_model, learning.daily_volume_forecast, refresh.refresh_on_arrival_stream, reconciliation.load_reconciliation,
        history.open_backlog_over_time, locations.repeat_location_complaints, members.dimension_member_log, analytics.agency_resolution_targets,
        raw_table.raw_table_compaction]


@pytest.fixture(scope="module")
def empty(spark, data_root, tmp_path_factory):
    folder, source = str(tmp_path_factory.mktemp("empty")), os.path.join(data_root, "sf0.001")
    for name in ("complaints_raw", "complaints_archive"):
        spark.read.parquet(f"{source}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    for name in ("borough_lookup", "complaint_type_lookup", "resolution_targets"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_no_raw_rows(spark, empty, job):
    out = job(spark, empty)
    assert out.columns and out.count() == 0
