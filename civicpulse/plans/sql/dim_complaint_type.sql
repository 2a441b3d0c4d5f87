-- Observed complaint types with category and flags, defaults for unlisted ones, plus Unknown.
SELECT md5(m.complaint_type) AS complaint_type_sk, m.complaint_type,
       coalesce(l.category, 'Other') AS category,
       coalesce(l.is_quality_of_life, false) AS is_quality_of_life,
       coalesce(l.is_emergency, false) AS is_emergency,
       l.complaint_type IS NULL AS is_missing_metadata,
       TIMESTAMP '2025-07-02 06:00:00' AS dim_loaded_at
FROM (SELECT DISTINCT complaint_type FROM staged_complaints
      WHERE complaint_type IS NOT NULL AND complaint_type <> 'Unknown') m
LEFT JOIN complaint_type_lookup l ON l.complaint_type = m.complaint_type
UNION ALL
SELECT md5('Unknown'), 'Unknown', 'Other', false, false, false, TIMESTAMP '2025-07-02 06:00:00'
