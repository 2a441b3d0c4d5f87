-- Deliveries and distinct complaints per creation date and cleaned borough over all raw rows.
SELECT created_at::DATE AS created_date,
       CASE WHEN upper(trim(borough, ' ')) IN ('UNSPECIFIED', '', 'NA', 'N/A') THEN NULL
            ELSE array_to_string(list_transform(regexp_extract_all(lower(trim(borough, ' ')), '[^\s!?@"^#$&~_,.:;+*%/|\\\[\](){}<>-]+|[\s!?@"^#$&~_,.:;+*%/|\\\[\](){}<>-]'), lambda w: upper(w[1]) || w[2:]), '') END AS borough,
       count(*)::BIGINT AS deliveries,
       count(DISTINCT trim(complaint_id, ' '))::BIGINT AS distinct_complaints
FROM base_complaints WHERE created_at IS NOT NULL GROUP BY ALL
