-- Age of the newest load at 2025-07-02 06:00.
SELECT max(extracted_at) AS newest_loaded_at,
       (epoch_us(TIMESTAMP '2025-07-02 06:00:00') - epoch_us(max(extracted_at))) / 3600000000.0 AS age_hours,
       CASE WHEN max(extracted_at) IS NULL THEN 'error'
            WHEN (epoch_us(TIMESTAMP '2025-07-02 06:00:00') - epoch_us(max(extracted_at))) / 3600000000.0 <= 24 THEN 'pass'
            WHEN (epoch_us(TIMESTAMP '2025-07-02 06:00:00') - epoch_us(max(extracted_at))) / 3600000000.0 <= 48 THEN 'warn'
            ELSE 'error' END AS status
FROM complaints_raw
