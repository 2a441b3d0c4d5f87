-- Weekly complaints and resolution rate per category.
SELECT f.created_week, t.category, count(*)::BIGINT AS complaints, count_if(f.is_resolved)::BIGINT AS resolved,
       count_if(t.is_emergency)::BIGINT AS emergency,
       (((2000 * count_if(f.is_resolved) + count(*)) // (2 * count(*))) / 10.0)::DECIMAL(5,1) AS pct_resolved
FROM fact_complaints f JOIN dim_complaint_type t ON t.complaint_type_sk = f.complaint_type_sk GROUP BY ALL
