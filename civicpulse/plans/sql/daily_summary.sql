-- Counts, resolution rate and response-time quantiles per date, borough and category.
SELECT f.created_date, b.borough_name, t.category,
       count(*)::BIGINT AS total_complaints,
       count_if(f.is_resolved)::BIGINT AS resolved_complaints,
       count_if(f.is_open)::BIGINT AS open_complaints,
       count_if(t.is_quality_of_life)::BIGINT AS quality_of_life_complaints,
       count_if(t.is_emergency)::BIGINT AS emergency_complaints,
       (((2000 * count_if(f.is_resolved) + count(*)) // (2 * count(*))) / 10.0)::DECIMAL(5,1) AS pct_resolved,
       round(quantile_cont(f.response_time_hours::DOUBLE, 0.5), 1)::DECIMAL(18,1) AS median_response_hours,
       round(quantile_cont(f.response_time_hours::DOUBLE, 0.9), 1)::DECIMAL(18,1) AS p90_response_hours,
       max(f.response_time_hours)::DECIMAL(18,2) AS max_response_hours,
       TIMESTAMP '2025-07-02 06:00:00' AS report_loaded_at
FROM fact_complaints f
JOIN dim_borough b ON b.borough_sk = f.borough_sk
JOIN dim_complaint_type t ON t.complaint_type_sk = f.complaint_type_sk
GROUP BY ALL
