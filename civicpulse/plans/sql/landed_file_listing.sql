-- Landed files with size, time and whether the raw table holds their records.
SELECT path, size_bytes, modified_at, path IN (SELECT filename FROM complaints_raw WHERE filename IS NOT NULL) AS is_loaded
FROM landed_files
