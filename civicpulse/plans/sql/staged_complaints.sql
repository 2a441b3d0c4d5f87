-- Cleaned complaints: the latest delivered row per trimmed id, then rows without id or time dropped.
SELECT * EXCLUDE (rn, raw_data) FROM (
    SELECT
        trim(complaint_id, ' ') AS complaint_id, created_at, closed_at, resolution_updated_at,
        nullif(trim(agency_code, ' '), '') AS agency_code,
        nullif(trim(agency_name, ' '), '') AS agency_name,
        array_to_string(list_transform(regexp_extract_all(lower(nullif(trim(complaint_type, ' '), '')), '[^\s!?@"^#$&~_,.:;+*%/|\\\[\](){}<>-]+|[\s!?@"^#$&~_,.:;+*%/|\\\[\](){}<>-]'), lambda w: upper(w[1]) || w[2:]), '') AS complaint_type,
        array_to_string(list_transform(regexp_extract_all(lower(nullif(trim(complaint_descriptor, ' '), '')), '[^\s!?@"^#$&~_,.:;+*%/|\\\[\](){}<>-]+|[\s!?@"^#$&~_,.:;+*%/|\\\[\](){}<>-]'), lambda w: upper(w[1]) || w[2:]), '') AS complaint_descriptor,
        array_to_string(list_transform(regexp_extract_all(lower(nullif(trim(status, ' '), '')), '[^\s!?@"^#$&~_,.:;+*%/|\\\[\](){}<>-]+|[\s!?@"^#$&~_,.:;+*%/|\\\[\](){}<>-]'), lambda w: upper(w[1]) || w[2:]), '') AS status,
        nullif(trim(resolution_description, ' '), '') AS resolution_description,
        nullif(trim(incident_zip, ' '), '') AS incident_zip,
        nullif(trim(incident_address, ' '), '') AS incident_address,
        nullif(trim(street_name, ' '), '') AS street_name,
        nullif(trim(city, ' '), '') AS city,
        CASE WHEN upper(trim(borough, ' ')) IN ('UNSPECIFIED', '', 'NA', 'N/A') THEN NULL
             ELSE array_to_string(list_transform(regexp_extract_all(lower(trim(borough, ' ')), '[^\s!?@"^#$&~_,.:;+*%/|\\\[\](){}<>-]+|[\s!?@"^#$&~_,.:;+*%/|\\\[\](){}<>-]'), lambda w: upper(w[1]) || w[2:]), '') END AS borough,
        nullif(trim(community_board, ' '), '') AS community_board,
        nullif(trim(council_district, ' '), '') AS council_district,
        CASE WHEN latitude BETWEEN 40.4 AND 41.0 THEN latitude END AS latitude,
        CASE WHEN longitude BETWEEN -74.3 AND -73.7 THEN longitude END AS longitude,
        array_to_string(list_transform(regexp_extract_all(lower(nullif(trim(submission_channel, ' '), '')), '[^\s!?@"^#$&~_,.:;+*%/|\\\[\](){}<>-]+|[\s!?@"^#$&~_,.:;+*%/|\\\[\](){}<>-]'), lambda w: upper(w[1]) || w[2:]), '') AS submission_channel,
        extracted_at, source_filename, source_relation, raw_data,
        row_number() OVER (PARTITION BY trim(complaint_id, ' ')
                           ORDER BY source_filename DESC, extracted_at DESC NULLS LAST, raw_data DESC,
                                    source_relation DESC NULLS LAST) AS rn
    FROM base_complaints
) WHERE rn = 1 AND complaint_id IS NOT NULL AND created_at IS NOT NULL
