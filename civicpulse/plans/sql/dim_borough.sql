-- Observed boroughs with lookup data and density, plus the Unknown member.
SELECT md5(m.borough_name) AS borough_sk, m.borough_name, l.borough_code, l.county_name,
       l.population_2020::BIGINT AS population_2020,
       round(l.area_sq_mi, 0)::BIGINT AS area_sq_mi,
       CASE WHEN l.area_sq_mi > 0 THEN round(l.population_2020 / l.area_sq_mi, 0) END::BIGINT AS population_density_per_sq_mi,
       l.borough_name IS NULL AS is_missing_metadata,
       TIMESTAMP '2025-07-02 06:00:00' AS dim_loaded_at
FROM (SELECT DISTINCT borough AS borough_name FROM staged_complaints
      WHERE borough IS NOT NULL AND borough <> 'Unknown') m
LEFT JOIN borough_lookup l ON l.borough_name = m.borough_name
UNION ALL
SELECT md5('Unknown'), 'Unknown', 'UN', 'Unknown', NULL, NULL, NULL, false, TIMESTAMP '2025-07-02 06:00:00'
