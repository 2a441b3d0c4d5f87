-- Rows loaded and files touched per load stamp.
SELECT extracted_at, count(*)::BIGINT AS rows_loaded, count(DISTINCT filename)::BIGINT AS files_loaded
FROM complaints_raw GROUP BY extracted_at
