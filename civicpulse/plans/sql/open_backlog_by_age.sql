-- Open backlog per borough and age bucket.
SELECT coalesce(borough, 'Unknown') AS borough, complaint_age_bucket, count(*)::BIGINT AS open_complaints,
       min(created_at) AS oldest_created_at
FROM enriched_complaints WHERE is_open GROUP BY ALL
