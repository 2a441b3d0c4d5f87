"""Learning from the complaint history: response-time prediction and daily volume forecasts.

Both are plain Spark aggregations, so they train on the whole history on the
cluster and their model tables stay small (one row per feature combination
or per category and weekday).

Response time: the target is scored by absolute error of ``ln(1 + hours)``,
which the median minimises, so the model is a set of tables of medians of
``ln(1 + hours)`` for feature combinations. A prediction starts at the global
median and moves, from coarse to specific combinations, towards each one's
median by the weight of its row count.

Volume: per category a level (mean daily count) times a weekday profile, over
the whole history and a zero-filled calendar so quiet days count. Each day's
weight halves with a fixed age.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from civicpulse.plans.inputs import complaint_tables
from civicpulse.session import written_once

FEATURES = ("complaint_type", "borough", "agency_code", "submission_channel", "created_hour",
            "created_day_of_week")
# Feature combinations from most to least specific.
BACKOFF_LEVELS: tuple[tuple[str, ...], ...] = (
    ("complaint_type", "agency_code", "created_hour"),
    ("complaint_type", "agency_code", "submission_channel"),
    ("complaint_type", "agency_code", "borough"),
    ("complaint_type", "agency_code"),
    ("complaint_type", "created_day_of_week"),
    ("complaint_type",),
    ("agency_code",),
)
PRIOR_ROWS = 25   # a combination with this many training rows weighs as much as the coarser estimate
SPLIT_AT = "2025-06-01 00:00:00"
NULL_TOKEN = "∅"


def _features(df: DataFrame) -> DataFrame:
    return df.select("complaint_id", "response_time_hours",
                     *[F.coalesce(F.col(c).cast("string"), F.lit(NULL_TOKEN)).alias(c) for c in FEATURES])


def timed_resolved(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("is_resolved") & F.col("response_time_hours").isNotNull())


def fit_response_model(train: DataFrame, levels: Sequence[Sequence[str]] = BACKOFF_LEVELS,
                       accuracy: int = 10000) -> dict[str, DataFrame | float]:
    """Median of ln(1 + hours) and row count per feature combination."""
    rows = _features(train).withColumn("_y", F.log1p(F.col("response_time_hours").cast("double")))
    tables: dict[str, DataFrame | float] = {}
    for i, cols in enumerate(levels):
        tables[f"level{i}"] = rows.groupBy(*cols).agg(
            F.percentile_approx("_y", 0.5, accuracy).alias(f"_m{i}"), F.count(F.lit(1)).alias(f"_n{i}"))
    tables["global"] = float(rows.agg(F.percentile_approx("_y", 0.5, accuracy)).first()[0] or 0)
    return tables


def predict_response(model: dict[str, DataFrame | float], rows: DataFrame,
                     levels: Sequence[Sequence[str]] = BACKOFF_LEVELS, prior_rows: float = PRIOR_ROWS) -> DataFrame:
    """Predicted hours (>= 0) for each row, from the medians of all its feature combinations."""
    scored = _features(rows)
    for i, cols in enumerate(levels):
        scored = scored.join(model[f"level{i}"], list(cols), "left")
    scored = scored.withColumn("_log", F.lit(model["global"]))
    for i in reversed(range(len(levels))):
        shrunk = (F.col(f"_n{i}") * F.col(f"_m{i}") + prior_rows * F.col("_log")) / (F.col(f"_n{i}") + prior_rows)
        scored = scored.withColumn("_log", F.coalesce(shrunk, "_log"))
    return scored.select("complaint_id", F.col("response_time_hours").alias("actual_hours"),
                         F.greatest(F.expm1("_log"), F.lit(0.0)).alias("predicted_hours"))


def log_error(pred: Column, actual: Column) -> Column:
    return F.abs(F.log1p(pred) - F.log1p(actual.cast("double")))


def split_by_time(enriched: DataFrame, split_at: str = SPLIT_AT) -> tuple[DataFrame, DataFrame]:
    """Resolved complaints with hours created before ``split_at``, and those from then on; written once,
    as every feature combination reads them."""
    timed = written_once(timed_resolved(enriched).select("complaint_id", "created_at", "response_time_hours", *FEATURES), "timed")
    cut = F.lit(split_at).cast("timestamp_ntz")
    return timed.where(F.col("created_at") < cut), timed.where(F.col("created_at") >= cut)


def response_model_scores(train: DataFrame, predictions: DataFrame) -> dict[str, float]:
    """The mean log error of predictions and of the training rows' global median."""
    baseline = float(train.agg(F.percentile(F.col("response_time_hours").cast("double"), 0.5)).first()[0])
    scores = predictions.agg(
        F.avg(log_error(F.col("predicted_hours"), F.col("actual_hours"))).alias("model"),
        F.avg(log_error(F.lit(baseline), F.col("actual_hours"))).alias("baseline")).first()
    return {"model": scores.model, "baseline": scores.baseline, "baseline_hours": baseline}


def resolution_time_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted hours of complaints created from the split on, learned from those before it."""
    train, test = split_by_time(complaint_tables(spark, base_dir).enriched)
    predictions = predict_response(fit_response_model(train), test)
    return predictions.select("complaint_id", F.col("actual_hours").cast("bigint").alias("actual_hours"),
                              "predicted_hours")


# ---- daily volume forecast ------------------------------------------------------------------------

HORIZON_DAYS = 14
LEVEL_HALF_LIFE = 14     # days after which a day's weight in the level halves
PROFILE_HALF_LIFE = 42   # the same for the weekday profile


def daily_category_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("category", "created_date").agg(F.count(F.lit(1)).alias("complaints"))


def forecast_volume(counts: DataFrame, origin: dt.date, horizon: int = HORIZON_DAYS,
                    level_half_life: float = LEVEL_HALF_LIFE,
                    profile_half_life: float = PROFILE_HALF_LIFE) -> DataFrame:
    """Forecast per category for the ``horizon`` days after ``origin`` from all days up to ``origin``."""
    past = counts.where(F.col("created_date") <= F.lit(origin))
    # every day since a category's first one, so days without complaints count as zero
    calendar = past.groupBy("category").agg(F.min("created_date").alias("_first")) \
        .select("category", F.explode(F.sequence("_first", F.lit(origin))).alias("created_date"))
    age = F.date_diff(F.lit(origin), F.col("created_date"))
    days = calendar.join(past, ["category", "created_date"], "left").select(
        "category", F.dayofweek("created_date").alias("dow"),
        F.coalesce("complaints", F.lit(0)).cast("double").alias("complaints"),
        F.pow(F.lit(0.5), age / level_half_life).alias("_recent"),
        F.pow(F.lit(0.5), age / profile_half_life).alias("_steady"))

    def mean(weight: str) -> Column:
        # a weight so old that it rounds to zero leaves nothing to divide by
        return F.try_divide(F.sum(F.col(weight) * F.col("complaints")), F.sum(weight))

    stats = days.groupBy("category").agg(mean("_recent").alias("level"), mean("_steady").alias("overall"))
    profile = days.groupBy("category", "dow").agg(mean("_steady").alias("dow_mean"))
    ahead = F.sequence(F.lit(origin + dt.timedelta(days=1)), F.lit(origin + dt.timedelta(days=horizon)))
    grid = stats.select("*", F.explode(ahead).alias("forecast_date")) \
        .withColumn("dow", F.dayofweek("forecast_date")).join(profile, ["category", "dow"], "left")
    # a weekday that a category's short history lacks gets the level itself
    factor = F.coalesce(F.when(F.col("overall") > 0, F.col("dow_mean") / F.col("overall")), F.lit(1.0))
    return grid.select("category", "forecast_date",
                       (F.col("level") * factor).alias("forecast_complaints"))


def daily_volume_forecast_report(labelled: DataFrame, as_of: str) -> DataFrame:
    """Two-week forecast from the last day before ``as_of`` that has staged complaints."""
    as_of_date = dt.datetime.fromisoformat(as_of).date()
    counts = written_once(daily_category_counts(labelled).where(F.col("created_date") < F.lit(as_of_date)), "daily-counts")
    origin = counts.agg(F.max("created_date")).first()[0] or as_of_date - dt.timedelta(days=1)
    return forecast_volume(counts, origin)


def daily_volume_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    t = complaint_tables(spark, base_dir)
    return daily_volume_forecast_report(t.labelled, t.as_of)
