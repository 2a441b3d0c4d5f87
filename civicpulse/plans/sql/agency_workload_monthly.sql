-- Monthly workload per agency.
SELECT agency_code, created_month, count(*)::BIGINT AS complaints, count_if(is_resolved)::BIGINT AS resolved,
       count_if(is_open)::BIGINT AS open, quantile_cont(response_time_hours::DOUBLE, 0.5) AS median_response_hours
FROM enriched_complaints GROUP BY ALL
