-- Raw rows staging drops: rows without an id, and ids whose latest row has no valid creation time.
WITH r AS (
  SELECT trim(json_extract_string(j, '$.unique_key'), ' ') AS complaint_id, filename AS source_filename,
         extracted_at, source_relation, raw_data, json_extract_string(j, '$.created_date') AS raw_created_date
  FROM (SELECT *, CASE WHEN json_valid(raw_data) THEN raw_data::JSON END AS j FROM complaints_raw)
)
SELECT complaint_id, source_filename, extracted_at, raw_created_date, 'missing_complaint_id' AS reason
FROM r WHERE complaint_id IS NULL
UNION ALL
SELECT complaint_id, source_filename, extracted_at, raw_created_date, 'invalid_created_at'
FROM (SELECT *, row_number() OVER (PARTITION BY complaint_id ORDER BY source_filename DESC, extracted_at DESC NULLS LAST,
                                    raw_data DESC, source_relation DESC NULLS LAST) AS rn
      FROM r WHERE complaint_id IS NOT NULL)
WHERE rn = 1 AND (CASE WHEN regexp_full_match(raw_created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                       THEN TRY_CAST(raw_created_date AS TIMESTAMP) END) IS NULL
