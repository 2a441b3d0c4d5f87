-- The complaint fact built from every enriched complaint.
SELECT md5(complaint_id) AS complaint_sk,
       md5(coalesce(borough, 'Unknown')) AS borough_sk,
       md5(coalesce(complaint_type, 'Unknown')) AS complaint_type_sk,
       complaint_id, agency_code, agency_name, status, submission_channel, incident_zip, incident_address,
       community_board, council_district, latitude, longitude, created_at, created_date, created_week,
       created_month, created_year, created_hour, created_day_of_week, closed_at, resolution_updated_at,
       response_time_hours::DECIMAL(18,2) AS response_time_hours,
       response_time_days::DECIMAL(18,2) AS response_time_days,
       days_since_created, is_resolved, is_open, has_geolocation, has_borough, complaint_age_bucket,
       resolution_description, extracted_at, TIMESTAMP '2025-07-02 06:00:00' AS fct_loaded_at
FROM enriched_complaints
