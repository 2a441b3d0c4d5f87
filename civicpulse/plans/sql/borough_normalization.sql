-- Raw borough texts, their cleaned values and lookup matches.
SELECT raw_borough, borough, l.borough_name IS NOT NULL AS in_lookup, raw_rows
FROM (
  SELECT borough AS raw_borough,
         CASE WHEN upper(trim(borough, ' ')) IN ('UNSPECIFIED', '', 'NA', 'N/A') THEN NULL
              ELSE array_to_string(list_transform(regexp_extract_all(lower(trim(borough, ' ')), '[^\s!?@"^#$&~_,.:;+*%/|\\\[\](){}<>-]+|[\s!?@"^#$&~_,.:;+*%/|\\\[\](){}<>-]'), lambda w: upper(w[1]) || w[2:]), '') END AS borough,
         count(*)::BIGINT AS raw_rows
  FROM base_complaints GROUP BY 1
) b LEFT JOIN borough_lookup l ON l.borough_name = b.borough
