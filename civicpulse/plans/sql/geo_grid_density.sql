-- Complaint counts on a 0.01-degree grid.
SELECT (floor(latitude * 100) / 100)::DECIMAL(6,2) AS cell_lat, (floor(longitude * 100) / 100)::DECIMAL(6,2) AS cell_lon,
       count(*)::BIGINT AS complaints, count_if(is_open)::BIGINT AS open
FROM enriched_complaints WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
