-- Response-time distribution of resolved complaints per borough and month.
SELECT b.borough_name, f.created_month, count(*)::BIGINT AS resolved_with_hours,
       quantile_cont(f.response_time_hours::DOUBLE, 0.5) AS median_hours,
       quantile_cont(f.response_time_hours::DOUBLE, 0.9) AS p90_hours,
       max(f.response_time_hours)::DECIMAL(18,2) AS max_hours
FROM fact_complaints f JOIN dim_borough b ON b.borough_sk = f.borough_sk
WHERE f.is_resolved AND f.response_time_hours IS NOT NULL GROUP BY ALL
