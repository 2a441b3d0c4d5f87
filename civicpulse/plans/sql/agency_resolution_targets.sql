-- Resolved complaints closed within the target hours of their category.
SELECT f.agency_code, t.category, f.created_month, r.target_hours, count(*)::BIGINT AS resolved,
       count_if(f.response_time_hours <= r.target_hours)::BIGINT AS within_target,
       (((2000 * count_if(f.response_time_hours <= r.target_hours) + count(*)) // (2 * count(*))) / 10.0)::DECIMAL(5,1) AS within_target_pct
FROM fact_complaints f JOIN dim_complaint_type t USING (complaint_type_sk) JOIN resolution_targets r USING (category)
WHERE f.is_resolved AND f.response_time_hours IS NOT NULL GROUP BY ALL
