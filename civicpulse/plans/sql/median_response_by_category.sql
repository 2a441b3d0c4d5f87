-- Resolved complaints and their median response hours per category.
SELECT t.category, count(*)::BIGINT AS complaints,
       quantile_cont(f.response_time_hours::DOUBLE, 0.5) AS median_hours
FROM fact_complaints f JOIN dim_complaint_type t ON t.complaint_type_sk = f.complaint_type_sk
WHERE f.is_resolved
GROUP BY t.category
