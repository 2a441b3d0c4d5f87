-- Late and future deliveries per load stamp.
SELECT extracted_at, count(*)::BIGINT AS rows,
       count_if(epoch_us(extracted_at) - epoch_us(created_at) > 7 * 86400000000)::BIGINT AS late_rows,
       max(floor((epoch_us(extracted_at) - epoch_us(created_at)) / 86400000000.0))::BIGINT AS max_lag_days,
       count_if(created_at > extracted_at)::BIGINT AS future_rows
FROM base_complaints WHERE extracted_at IS NOT NULL AND created_at IS NOT NULL GROUP BY extracted_at
