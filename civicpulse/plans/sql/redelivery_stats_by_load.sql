-- New and re-delivered keys per load stamp.
WITH k AS (SELECT extracted_at, nullif(trim(json_extract_string(raw_data, '$.unique_key'), ' '), '') AS key
           FROM complaints_raw WHERE extracted_at IS NOT NULL),
     firsts AS (SELECT key, min(extracted_at) AS first_at FROM k WHERE key IS NOT NULL GROUP BY key)
SELECT extracted_at, count(*)::BIGINT AS rows,
       count(DISTINCT key)::BIGINT AS distinct_keys,
       count(DISTINCT CASE WHEN first_at = extracted_at THEN key END)::BIGINT AS new_keys,
       (count(DISTINCT key) - count(DISTINCT CASE WHEN first_at = extracted_at THEN key END))::BIGINT AS redelivered_keys
FROM k LEFT JOIN firsts USING (key) GROUP BY extracted_at
