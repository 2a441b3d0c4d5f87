-- Top-level payload keys with their null, empty and non-string value counts and load span.
WITH r AS (SELECT CASE WHEN json_valid(raw_data) THEN raw_data::JSON END AS j, extracted_at FROM complaints_raw),
kv AS (SELECT unnest(json_keys(j)) AS k, j, extracted_at FROM r WHERE json_type(j) = 'OBJECT'),
typed AS (SELECT k, extracted_at, json_type(j, '$."' || k || '"') AS t,
                 json_extract_string(j, '$."' || k || '"') AS s FROM kv)
SELECT k AS json_key, count(*)::BIGINT AS rows_with_key,
       count_if(t = 'NULL')::BIGINT AS null_values,
       count_if(t = 'VARCHAR' AND s = '')::BIGINT AS empty_strings,
       count_if(t NOT IN ('VARCHAR', 'NULL'))::BIGINT AS non_string_values,
       min(extracted_at) AS first_seen, max(extracted_at) AS last_seen
FROM typed GROUP BY k
