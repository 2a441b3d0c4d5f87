-- Fact rows joined to both dimensions.
SELECT f.complaint_id, f.created_date, f.created_month, b.borough_name, b.borough_code, t.complaint_type, t.category,
       t.is_quality_of_life, t.is_emergency, f.status, f.is_resolved, f.is_open, f.response_time_hours
FROM fact_complaints f JOIN dim_borough b ON b.borough_sk = f.borough_sk
JOIN dim_complaint_type t ON t.complaint_type_sk = f.complaint_type_sk
