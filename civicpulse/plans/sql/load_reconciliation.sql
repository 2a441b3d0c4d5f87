-- What became of every raw row, per load stamp. A row is the chosen one of its complaint when it ranks first.
WITH ranked AS (
    SELECT trim(complaint_id, ' ') AS id, created_at, extracted_at,
           row_number() OVER (PARTITION BY trim(complaint_id, ' ')
                              ORDER BY source_filename DESC, extracted_at DESC NULLS LAST, raw_data DESC, source_relation DESC NULLS LAST) AS rn
    FROM base_complaints
)
SELECT extracted_at, count(*)::BIGINT AS raw_rows,
       count_if(id IS NULL)::BIGINT AS missing_id,
       count_if(id IS NOT NULL AND rn > 1)::BIGINT AS superseded,
       count_if(id IS NOT NULL AND rn = 1 AND created_at IS NULL)::BIGINT AS invalid_created_at,
       count_if(id IS NOT NULL AND rn = 1 AND created_at IS NOT NULL AND id IN (SELECT complaint_id FROM fact_complaints))::BIGINT AS published,
       count_if(id IS NOT NULL AND rn = 1 AND created_at IS NOT NULL AND id NOT IN (SELECT complaint_id FROM fact_complaints))::BIGINT AS lost
FROM ranked GROUP BY extracted_at
