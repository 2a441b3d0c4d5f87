"""Declared schemas of the published gold tables and their NOT NULL constraints."""

from __future__ import annotations

from civicpulse.operators.quality import TableContract

DIM_BOROUGH = TableContract(
    "dim_borough",
    "borough_sk string, borough_name string, borough_code string, county_name string, "
    "population_2020 bigint, area_sq_mi bigint, population_density_per_sq_mi bigint, "
    "is_missing_metadata boolean, dim_loaded_at timestamp_ntz",
    ("borough_sk", "borough_name", "is_missing_metadata", "dim_loaded_at"),
)

DIM_COMPLAINT_TYPE = TableContract(
    "dim_complaint_type",
    "complaint_type_sk string, complaint_type string, category string, is_quality_of_life boolean, "
    "is_emergency boolean, is_missing_metadata boolean, dim_loaded_at timestamp_ntz",
    ("complaint_type_sk", "complaint_type", "category", "is_quality_of_life", "is_emergency",
     "is_missing_metadata", "dim_loaded_at"),
)

FCT_COMPLAINTS = TableContract(
    "fct_complaints",
    "complaint_sk string, borough_sk string, complaint_type_sk string, complaint_id string, "
    "agency_code string, agency_name string, status string, submission_channel string, "
    "incident_zip string, incident_address string, community_board string, council_district string, "
    "latitude decimal(18,12), longitude decimal(18,12), created_at timestamp_ntz, created_date date, "
    "created_week date, created_month date, created_year int, created_hour int, "
    "created_day_of_week string, closed_at timestamp_ntz, resolution_updated_at timestamp_ntz, "
    "response_time_hours decimal(18,2), response_time_days decimal(18,2), days_since_created bigint, "
    "is_resolved boolean, is_open boolean, has_geolocation boolean, has_borough boolean, "
    "complaint_age_bucket string, resolution_description string, extracted_at timestamp_ntz, "
    "fct_loaded_at timestamp_ntz",
    ("complaint_sk", "borough_sk", "complaint_type_sk", "complaint_id", "created_at", "is_resolved",
     "is_open", "has_geolocation", "has_borough", "extracted_at", "fct_loaded_at"),
)

DASHBOARD_DAILY_SUMMARY = TableContract(
    "dashboard_daily_summary",
    "created_date date, borough_name string, category string, total_complaints bigint, "
    "resolved_complaints bigint, open_complaints bigint, quality_of_life_complaints bigint, "
    "emergency_complaints bigint, pct_resolved decimal(5,1), median_response_hours decimal(18,1), "
    "p90_response_hours decimal(18,1), max_response_hours decimal(18,2), report_loaded_at timestamp_ntz",
    ("created_date", "borough_name", "category", "total_complaints", "report_loaded_at"),
)

GOLD_CONTRACTS = (DIM_BOROUGH, DIM_COMPLAINT_TYPE, FCT_COMPLAINTS, DASHBOARD_DAILY_SUMMARY)
