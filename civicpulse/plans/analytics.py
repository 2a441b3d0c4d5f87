"""Reports over the gold tables: dashboards, trends, distributions and ad hoc views.

Each report is a function of the models it reads (``*_report``) and a job
entry point of ``(spark, base_dir)`` that builds those models from the source
tables. Reports group first and only then sort or rank, so every sort runs over
aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from civicpulse.operators.columns import response_time
from civicpulse.operators.relational import (
    exact_quantiles, newest_records, order_report, percent_rate, rank_with_ties,
)
from civicpulse.plans.inputs import complaint_tables
from civicpulse.plans.models import UNKNOWN_MEMBER
from civicpulse.sources.tables import scan_table

DASHBOARD_MEASURES = ("complaints", "resolved", "open", "emergency")


def _dashboard_measures(summary: DataFrame, by: list[str]) -> DataFrame:
    agg = summary.groupBy(*by).agg(
        F.sum("total_complaints").cast("bigint").alias("complaints"),
        F.sum("resolved_complaints").cast("bigint").alias("resolved"),
        F.sum("open_complaints").cast("bigint").alias("open"),
        F.sum("emergency_complaints").cast("bigint").alias("emergency"),
    )
    return agg.withColumn("pct_resolved", percent_rate(F.col("resolved"), F.col("complaints")))


def dashboard_measures_report(summary: DataFrame, by: list[str]) -> DataFrame:
    """Volume, resolved, open, emergency and resolution rate from the summary's sums.

    Rates are ratios of sums; the summary's percentiles are never re-aggregated.
    """
    return _dashboard_measures(summary, by)


def dashboard_measures_by_borough(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard_measures_report(complaint_tables(spark, base_dir).summary, ["borough_name"])


def dashboard_measures_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard_measures_report(complaint_tables(spark, base_dir).summary, ["category"])


def dashboard_measures_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard_measures_report(complaint_tables(spark, base_dir).summary, ["created_date"])


def dashboard_overall_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard_measures_report(complaint_tables(spark, base_dir).summary, [])


def monthly_resolution_trend_report(summary: DataFrame) -> DataFrame:
    """Monthly volume and resolution rate (ratio of sums), oldest month first."""
    agg = summary.groupBy(F.trunc("created_date", "month").alias("month")).agg(
        F.sum("total_complaints").cast("bigint").alias("complaints"),
        F.sum("resolved_complaints").alias("_resolved"),
    )
    report = agg.select("month", "complaints",
                        percent_rate(F.col("_resolved"), F.col("complaints")).alias("pct_resolved"))
    return order_report(report, "month", descending=False)


def monthly_resolution_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_resolution_trend_report(complaint_tables(spark, base_dir).summary)


def complaints_per_capita_report(labelled: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Complaints per 100,000 residents for boroughs with a known population, highest first."""
    members = boroughs.where(F.col("population_2020").isNotNull() & (F.col("borough_name") != UNKNOWN_MEMBER)) \
        .select("borough_name", F.col("population_2020").cast("bigint").alias("population_2020"))
    counts = labelled.groupBy("borough_name").agg(F.count(F.lit(1)).alias("total_complaints"))
    joined = counts.join(members, "borough_name", "inner")
    per_100k = F.round(F.col("total_complaints").cast("decimal(38,6)") * 100000
                       / F.col("population_2020").cast("decimal(38,6)"), 2).cast("decimal(18,2)")
    report = joined.select("borough_name", "population_2020",
                           "total_complaints", per_100k.alias("complaints_per_100k"))
    return order_report(report, "complaints_per_100k", tie_break=["borough_name"])


def complaints_per_capita(spark: SparkSession, base_dir: str) -> DataFrame:
    t = complaint_tables(spark, base_dir)
    return complaints_per_capita_report(t.labelled, t.boroughs)


def median_response_by_category_report(labelled: DataFrame) -> DataFrame:
    """Resolved complaints and their unrounded median hours per category, slowest first."""
    agg = labelled.where(F.col("is_resolved")).groupBy("category").agg(
        F.count(F.lit(1)).alias("complaints"),
        *exact_quantiles("response_time_hours", [0.5], ["median_hours"]),
    )
    return order_report(agg, "median_hours", tie_break=["category"])


def median_response_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return median_response_by_category_report(complaint_tables(spark, base_dir).labelled)


def agency_workload_report(enriched: DataFrame) -> DataFrame:
    """Per agency and creation month: created, resolved, open and median response hours."""
    return enriched.groupBy("agency_code", "created_month").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_if(F.col("is_resolved")).alias("resolved"),
        F.count_if(F.col("is_open")).alias("open"),
        *exact_quantiles("response_time_hours", [0.5], ["median_response_hours"]),
    )


def agency_workload_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return agency_workload_report(complaint_tables(spark, base_dir).enriched)


def submission_channel_mix_report(enriched: DataFrame) -> DataFrame:
    """Complaints per month and channel with the channel's share of its month."""
    counts = enriched.groupBy("created_month", "submission_channel").agg(F.count(F.lit(1)).alias("complaints"))
    month_total = F.sum("complaints").over(Window.partitionBy("created_month"))
    return counts.withColumn("share", F.col("complaints") / month_total)


def submission_channel_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return submission_channel_mix_report(complaint_tables(spark, base_dir).enriched)


def hour_weekday_heatmap_report(enriched: DataFrame) -> DataFrame:
    """Complaints and resolved complaints per weekday and hour of creation."""
    return enriched.groupBy("created_day_of_week", "created_hour").agg(
        F.count(F.lit(1)).alias("complaints"), F.count_if(F.col("is_resolved")).alias("resolved"))


def hour_weekday_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return hour_weekday_heatmap_report(complaint_tables(spark, base_dir).enriched)


def open_backlog_report(enriched: DataFrame) -> DataFrame:
    """Open complaints per borough (missing borough shown as Unknown) and age bucket."""
    open_rows = enriched.where(F.col("is_open"))
    return open_rows.groupBy(F.coalesce("borough", F.lit("Unknown")).alias("borough"), "complaint_age_bucket") \
        .agg(F.count(F.lit(1)).alias("open_complaints"), F.min("created_at").alias("oldest_created_at"))


def open_backlog_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return open_backlog_report(complaint_tables(spark, base_dir).enriched)


def top_zip_codes_report(staged: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` ZIP codes by complaints in each creation month, ties at the edge kept."""
    counts = staged.where(F.col("incident_zip").isNotNull()) \
        .groupBy(F.trunc(F.col("created_at").cast("date"), "month").alias("created_month"), "incident_zip") \
        .agg(F.count(F.lit(1)).alias("complaints"))
    ranked = rank_with_ties(counts, ["created_month"], [F.col("complaints").desc()], top)
    return ranked.select("created_month", "incident_zip", "complaints", F.col("rank").cast("int").alias("rank"))


def top_zip_codes_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_zip_codes_report(complaint_tables(spark, base_dir).staged)


def geo_grid_report(enriched: DataFrame, cell: str = "0.01") -> DataFrame:
    """Complaints and open complaints per grid cell of kept coordinates (cell = floor to ``cell`` degrees)."""
    step = F.lit(cell).cast("decimal(6,2)")

    def snap(c: Column) -> Column:
        return (F.floor(c / step) * step).cast("decimal(6,2)")

    located = enriched.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.groupBy(snap(F.col("latitude")).alias("cell_lat"), snap(F.col("longitude")).alias("cell_lon")) \
        .agg(F.count(F.lit(1)).alias("complaints"), F.count_if(F.col("is_open")).alias("open"))


def geo_grid_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo_grid_report(complaint_tables(spark, base_dir).enriched)


def response_time_by_borough_month_report(labelled: DataFrame) -> DataFrame:
    """Resolved complaints with hours per borough and month: count, median, p90, maximum."""
    timed = labelled.where(F.col("is_resolved") & F.col("response_time_hours").isNotNull())
    return timed.groupBy("borough_name", "created_month").agg(
        F.count(F.lit(1)).alias("resolved_with_hours"),
        *exact_quantiles("response_time_hours", [0.5, 0.9], ["median_hours", "p90_hours"]),
        F.max("response_time_hours").cast("decimal(18,2)").alias("max_hours"),
    )


def response_time_by_borough_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return response_time_by_borough_month_report(complaint_tables(spark, base_dir).labelled)


def newest_complaints_report(staged: DataFrame, n: int = 1000, offset: int = 0) -> DataFrame:
    """The newest ``n`` cleaned complaints after skipping ``offset``, by creation time then id."""
    cols = ["complaint_id", "created_at", "complaint_type", "borough", "status", "agency_code"]
    return newest_records(staged.select(*cols),
                          [F.col("created_at").desc_nulls_last(), F.col("complaint_id").asc_nulls_last()],
                          n, offset)


def newest_complaints(spark: SparkSession, base_dir: str) -> DataFrame:
    return newest_complaints_report(complaint_tables(spark, base_dir).staged)


def star_view_report(labelled: DataFrame) -> DataFrame:
    """Fact rows with the names and flags of both dimension members."""
    return labelled.select(
        "complaint_id", "created_date", "created_month", "borough_name", "borough_code",
        F.col("type_name").alias("complaint_type"), "category",
        F.col("type_is_quality_of_life").alias("is_quality_of_life"),
        F.col("type_is_emergency").alias("is_emergency"),
        "status", "is_resolved", "is_open", "response_time_hours",
    )


def complaints_star_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return star_view_report(complaint_tables(spark, base_dir).labelled)


def weekly_volume_report(labelled: DataFrame) -> DataFrame:
    """Complaints, resolved, emergency and resolution rate per Monday-start week and category."""
    agg = labelled.groupBy("created_week", "category").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_if(F.col("is_resolved")).alias("resolved"),
        F.count_if(F.col("type_is_emergency")).alias("emergency"),
    )
    return agg.withColumn("pct_resolved", percent_rate(F.col("resolved"), F.col("complaints")))


def weekly_volume_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_volume_report(complaint_tables(spark, base_dir).labelled)


def unmatched_types_report(staged: DataFrame, types: DataFrame) -> DataFrame:
    """Complaint types missing from the lookup, with their staged volume."""
    volume = staged.groupBy("complaint_type").agg(F.count(F.lit(1)).alias("staged_rows"))
    return volume.where(F.col("complaint_type") != UNKNOWN_MEMBER).join(types, "complaint_type", "left_anti")


def unmatched_complaint_types(spark: SparkSession, base_dir: str) -> DataFrame:
    t = complaint_tables(spark, base_dir)
    return unmatched_types_report(t.staged, t.complaint_types)


def approx_distinct_by_day_report(base: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct trimmed ids per creation date, with the exact row count.

    The sketch merges map-side, so each day costs a few kilobytes of shuffle
    however many deliveries it has.
    """
    rows = base.select(F.col("created_at").cast("date").alias("created_date"),
                       F.trim("complaint_id").alias("_id")) \
        .where(F.col("created_date").isNotNull() & F.col("_id").isNotNull())
    return rows.groupBy("created_date").agg(
        F.approx_count_distinct("_id", rsd).alias("approx_distinct_complaints"),
        F.count(F.lit(1)).alias("exact_rows"))


def approx_distinct_complaints_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_by_day_report(complaint_tables(spark, base_dir).base)


def approx_quantiles_report(labelled: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 response hours per category (rank error about 1/accuracy)."""
    timed = labelled.where(F.col("response_time_hours").isNotNull())
    q = F.percentile_approx(F.col("response_time_hours").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = timed.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_response_quantiles_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_quantiles_report(complaint_tables(spark, base_dir).labelled)


def resolution_targets_report(labelled: DataFrame, targets: DataFrame) -> DataFrame:
    """Resolved complaints per agency, category and month, and how many met their category's target hours.

    Categories without a target are left out. The fixed targets are broadcast
    while under Spark's size threshold, so the facts are only counted, not moved.
    """
    timed = labelled.where(F.col("is_resolved") & F.col("response_time_hours").isNotNull()).join(targets, "category")
    counts = timed.groupBy("agency_code", "category", "created_month", "target_hours").agg(
        F.count(F.lit(1)).alias("resolved"), F.count_if(F.col("response_time_hours") <= F.col("target_hours")).alias("within_target"))
    return counts.withColumn("within_target_pct", percent_rate(F.col("within_target"), F.col("resolved")))


def agency_resolution_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    targets = scan_table(spark, base_dir, "resolution_targets", ["category", "target_hours"])
    return resolution_targets_report(complaint_tables(spark, base_dir).labelled, targets)


def time_to_close_report(labelled: DataFrame) -> DataFrame:
    """Share of complaints still open after each hour, per category (Kaplan-Meier).

    A complaint not closed yet counts as open for as long as it was watched, from
    its creation to its last delivery; a median of response times leaves it out.
    Rows are first counted by hour, so the running sums hold one row per category
    and hour, however many complaints there are.
    """
    watched = response_time("created_at", "extracted_at")["response_time_hours"]
    hours = F.coalesce(F.col("response_time_hours").cast("bigint"), F.when(F.col("closed_at").isNull(), watched))
    by_hour = labelled.withColumn("hours", hours).where(F.col("hours").isNotNull()).groupBy("category", "hours").agg(
        F.count(F.lit(1)).alias("n"), F.count("response_time_hours").alias("closed"))
    later = Window.partitionBy("category").orderBy(F.col("hours").desc())
    until = Window.partitionBy("category").orderBy("hours").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risk = by_hour.withColumn("at_risk", F.sum("n").over(later)).where(F.col("closed") > 0)
    return risk.select("category", "hours", "at_risk", "closed",
                       F.product(1 - F.col("closed") / F.col("at_risk")).over(until).alias("share_open"))


def time_to_close_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_to_close_report(complaint_tables(spark, base_dir).labelled)
