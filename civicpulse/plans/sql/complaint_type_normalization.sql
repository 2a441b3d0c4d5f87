-- Raw complaint-type texts, their cleaned values and lookup matches.
SELECT raw_complaint_type, complaint_type, l.complaint_type IS NOT NULL AS in_lookup, raw_rows
FROM (
  SELECT complaint_type AS raw_complaint_type,
         array_to_string(list_transform(regexp_extract_all(lower(nullif(trim(complaint_type, ' '), '')), '[^\s!?@"^#$&~_,.:;+*%/|\\\[\](){}<>-]+|[\s!?@"^#$&~_,.:;+*%/|\\\[\](){}<>-]'), lambda w: upper(w[1]) || w[2:]), '') AS complaint_type,
         count(*)::BIGINT AS raw_rows
  FROM base_complaints GROUP BY 1
) c LEFT JOIN (SELECT DISTINCT complaint_type FROM complaint_type_lookup) l USING (complaint_type)
