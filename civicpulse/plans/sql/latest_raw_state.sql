-- Newest raw state per untrimmed key.
SELECT complaint_id, status, closed_at, resolution_description, resolution_updated_at, agency_code FROM (
  SELECT json_extract_string(j, '$.unique_key') AS complaint_id,
         json_extract_string(j, '$.status') AS status,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.closed_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
              THEN TRY_CAST(json_extract_string(j, '$.closed_date') AS TIMESTAMP) END AS closed_at,
         json_extract_string(j, '$.resolution_description') AS resolution_description,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.resolution_action_updated_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
              THEN TRY_CAST(json_extract_string(j, '$.resolution_action_updated_date') AS TIMESTAMP) END AS resolution_updated_at,
         json_extract_string(j, '$.agency') AS agency_code,
         row_number() OVER (PARTITION BY json_extract_string(j, '$.unique_key')
                            ORDER BY filename DESC, extracted_at DESC NULLS LAST, raw_data DESC, source_relation DESC NULLS LAST) AS rn
  FROM (SELECT *, CASE WHEN json_valid(raw_data) THEN raw_data::JSON END AS j FROM complaints_raw)
  WHERE json_extract_string(j, '$.unique_key') IS NOT NULL
) WHERE rn = 1
