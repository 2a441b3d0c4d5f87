-- Row counts of the tables a first nightly run publishes.
SELECT 'dim_borough' AS table_name, count(*)::BIGINT AS row_count FROM dim_borough
UNION ALL SELECT 'dim_complaint_type', count(*)::BIGINT FROM dim_complaint_type
UNION ALL SELECT 'fct_complaints', count(*)::BIGINT FROM fact_complaints
UNION ALL SELECT 'dashboard_daily_summary', count(*)::BIGINT FROM daily_summary
UNION ALL SELECT 'complaint_history', count(DISTINCT json_extract_string(CASE WHEN json_valid(raw_data) THEN raw_data::JSON END,
                 '$.unique_key'))::BIGINT FROM complaints_raw
