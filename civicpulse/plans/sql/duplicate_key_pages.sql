-- Keys delivered in more than one file of one landing day.
SELECT landing_day, complaint_id, count(DISTINCT filename)::BIGINT AS files, count(*)::BIGINT AS rows
FROM (SELECT TRY_CAST(CASE WHEN regexp_full_match(split_part(filename, '/', 2), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           THEN split_part(filename, '/', 2) END AS DATE) AS landing_day,
             nullif(trim(json_extract_string(raw_data, '$.unique_key'), ' '), '') AS complaint_id, filename
      FROM complaints_raw)
WHERE landing_day IS NOT NULL AND complaint_id IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT filename) > 1
