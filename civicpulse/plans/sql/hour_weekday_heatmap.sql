-- Complaints by weekday and hour of creation.
SELECT created_day_of_week, created_hour, count(*)::BIGINT AS complaints, count_if(is_resolved)::BIGINT AS resolved
FROM enriched_complaints GROUP BY ALL
