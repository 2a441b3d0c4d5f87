-- Coordinate outcomes per axis.
WITH v AS (SELECT json_extract_string(j, '$.latitude') AS lat, json_extract_string(j, '$.longitude') AS lon
           FROM (SELECT CASE WHEN json_valid(raw_data) THEN raw_data::JSON END AS j FROM complaints_raw))
SELECT 'latitude' AS axis,
       CASE WHEN lat IS NULL THEN 'absent' WHEN TRY_CAST(lat AS DECIMAL(18,12)) IS NULL THEN 'unparseable'
            WHEN TRY_CAST(lat AS DECIMAL(18,12)) NOT BETWEEN 40.4 AND 41.0 THEN 'out_of_bounds' ELSE 'kept' END AS outcome,
       count(*)::BIGINT AS raw_rows FROM v GROUP BY ALL
UNION ALL
SELECT 'longitude',
       CASE WHEN lon IS NULL THEN 'absent' WHEN TRY_CAST(lon AS DECIMAL(18,12)) IS NULL THEN 'unparseable'
            WHEN TRY_CAST(lon AS DECIMAL(18,12)) NOT BETWEEN -74.3 AND -73.7 THEN 'out_of_bounds' ELSE 'kept' END,
       count(*)::BIGINT FROM v GROUP BY ALL
