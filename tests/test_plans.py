"""Physical plan properties the jobs rely on at scale."""

from pyspark.sql import functions as F

from civicpulse.plans import analytics, drift, facts, history, models as M
from civicpulse.plans.inputs import complaint_tables
from civicpulse.sources.store import TableStore
from civicpulse.sources.tables import read_raw


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_shuffles_raw_rows_and_limits_groups_before_the_shuffle(spark, sf001):
    staged = M.staged_complaints(read_raw(spark, sf001))
    for df in (staged, staged.where("status = 'Closed' and closed_at > created_at")):
        plan = physical_plan(df)
        assert plan.count("from_json(") == 2   # two fields of every row, then the whole record of the latest rows
        below_shuffle = plan[plan.find("Exchange hashpartitioning(complaint_id"):]
        assert below_shuffle.count("from_json(") == 1 and "agency_code" not in below_shuffle
    partial = plan.find("WindowGroupLimit")
    exchange = plan.find("Exchange hashpartitioning(complaint_id")
    assert "Partial" in plan and -1 < exchange < plan.rfind("WindowGroupLimit")
    assert partial != -1


def test_models_use_no_python_functions(spark, sf001):
    t = complaint_tables(spark, sf001)
    for df in (t.staged, t.enriched, t.fact, t.dim_borough, t.dim_complaint_type, t.summary):
        plan = physical_plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    t = complaint_tables(spark, sf001)
    plan = physical_plan(t.boroughs.select("borough_name"))
    assert "ReadSchema: struct<borough_name:string" in plan or "struct<borough_name:string>" in plan


def test_small_dimensions_are_broadcast_at_run_time(spark, sf001):
    t = complaint_tables(spark, sf001)
    plan = executed_plan(analytics.complaints_per_capita_report(t.labelled, t.boroughs))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_reports_read_only_the_columns_they_use(spark, sf001):
    from civicpulse.plans import audits, landing
    listing = physical_plan(landing.landed_file_listing(spark, sf001))
    assert "content" not in listing
    report = physical_plan(audits.raw_load_report(spark, sf001))
    assert "raw_data" not in report and "ReadSchema: struct<filename:string,extracted_at:timestamp_ntz>" in report


def test_reports_scan_the_raw_table_once_and_keep_facts_off_label_shuffles(spark, sf001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")   # below the size of the raw table
    try:
        reports = [complaint_tables(spark, sf001).summary] + [job(spark, sf001) for job in (
            analytics.dashboard_measures_by_borough, analytics.dashboard_overall_kpis, analytics.monthly_resolution_trend,
            analytics.complaints_per_capita, analytics.median_response_by_category, analytics.complaints_star_view,
            analytics.weekly_volume_by_category, analytics.response_time_by_borough_month)]
        for df in reports:
            plan = physical_plan(df)
            assert plan.count("complaints_raw.parquet") == 1
            assert "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def shuffled_schemas(df) -> list[str]:
    """The columns that each shuffle of a plan carries."""
    plan = df._jdf.queryExecution().executedPlan()
    nodes, found = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan], []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            found.append(node.schema().simpleString())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return found


def sorts_whole_splits(df) -> bool:
    """Whether a plan sorts rows that no shuffle has dealt yet, which takes as much memory as an input split has rows."""
    plan = df._jdf.queryExecution().executedPlan()
    nodes = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Sort" and "Exchange" not in node.toString():
            return True
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return False


def test_fact_replay_shuffles_each_record_once_and_unparsed(spark, sf001):
    carried = shuffled_schemas(facts.replay_deltas(read_raw(spark, sf001)))
    assert len(carried) == 2
    assert all(columns.count("raw_data") == 1 and "agency_code" not in columns for columns in carried)


def test_drift_report_replays_unparsed_records(spark, sf001, monkeypatch):
    carried, publish = {}, TableStore.publish

    def recorded(store, name, df, *args, **options):
        carried[name] = shuffled_schemas(df)
        return publish(store, name, df, *args, **options)

    monkeypatch.setattr(TableStore, "publish", recorded)
    drift.fact_drift_report(spark, sf001)
    assert [columns.count("raw_data") for columns in carried["fct_complaints_runs"]] == [1, 1]


def test_drift_report_replays_records_without_sorting_whole_splits(spark, sf001, monkeypatch):
    sorting, publish = {}, TableStore.publish

    def recorded(store, name, df, *args, **options):
        sorting[name] = sorts_whole_splits(df)
        return publish(store, name, df, *args, **options)

    monkeypatch.setattr(TableStore, "publish", recorded)
    drift.fact_drift_report(spark, sf001)
    assert sorting["fct_complaints_runs"] is False


def test_history_orders_loads_without_the_records(spark, sf001):
    carried = shuffled_schemas(history.history_backfill(read_raw(spark, sf001)))
    assert sorted(columns.count("raw_data") for columns in carried) == [0, 1]


def test_status_transitions_shuffle_each_record_once(spark, sf001):
    carried = shuffled_schemas(history.complaint_status_transitions(spark, sf001))
    assert sum(columns.count("raw_data") for columns in carried) == 1


def test_status_transitions_sort_no_whole_splits(spark, sf001):
    assert not sorts_whole_splits(history.complaint_status_transitions(spark, sf001))


def test_dwell_times_shuffle_each_record_once(spark, sf001):
    carried = shuffled_schemas(history.status_dwell_times(spark, sf001))
    assert sum(columns.count("raw_data") for columns in carried) == 1


def test_dwell_times_sort_no_whole_splits(spark, sf001):
    assert not sorts_whole_splits(history.status_dwell_times(spark, sf001))


def test_fact_after_all_runs_needs_no_further_shuffle(spark, sf001):
    raw = read_raw(spark, sf001)
    assert len(shuffled_schemas(facts.fact_after_runs(raw))) == 2


def test_a_snapshot_run_ranks_the_raw_rows_once(spark, sf001):
    raw = read_raw(spark, sf001)
    store = TableStore.for_session(spark, "history")
    history.snapshot_into_store(store, raw.where("extracted_at < timestamp_ntz'2025-05-01'"), "2025-05-01 06:00:00")
    plan = history.plan_snapshot(store, raw, M.DEFAULT_AS_OF)
    for df in (plan.rewritten, plan.candidate):
        assert not any("complaints_raw" in path for path in df.inputFiles())


def test_page_profiles_parse_each_record_once(spark, sf001):
    from civicpulse.plans import landing
    elements = read_raw(spark, sf001).select("filename", F.try_parse_json("raw_data").alias("element"))
    assert physical_plan(landing.profile_elements(elements, "filename")).count("complaints_raw.parquet") == 1
