-- Raw rows identical in all four columns, loaded more than once.
SELECT raw_data, filename, extracted_at, source_relation, count(*)::BIGINT AS copies
FROM complaints_raw GROUP BY ALL HAVING count(*) > 1
