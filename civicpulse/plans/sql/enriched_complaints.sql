-- Staged complaints plus calendar parts, response times, flags and age at 2025-07-02 06:00.
SELECT
    complaint_id, created_at, closed_at, resolution_updated_at, agency_code, agency_name, complaint_type,
    complaint_descriptor, status, resolution_description, incident_zip, incident_address, street_name, city,
    borough, community_board, council_district, latitude, longitude, submission_channel,
    created_at::DATE AS created_date,
    date_trunc('month', created_at)::DATE AS created_month,
    date_trunc('week', created_at)::DATE AS created_week,
    year(created_at)::INTEGER AS created_year,
    hour(created_at)::INTEGER AS created_hour,
    strftime(created_at, '%a') AS created_day_of_week,
    CASE WHEN closed_at >= created_at THEN date_diff('hour', created_at, closed_at) END::BIGINT AS response_time_hours,
    CASE WHEN closed_at >= created_at THEN date_diff('day', created_at, closed_at) END::BIGINT AS response_time_days,
    coalesce(status IN ('Closed', 'Resolved') AND closed_at IS NOT NULL, false) AS is_resolved,
    coalesce(status IN ('Open', 'Pending', 'Started', 'In Progress', 'Assigned') OR closed_at IS NULL, false) AS is_open,
    date_diff('day', created_at::DATE, DATE '2025-07-02')::BIGINT AS days_since_created,
    CASE WHEN date_diff('day', created_at::DATE, DATE '2025-07-02') = 0 THEN 'Same Day'
         WHEN date_diff('day', created_at::DATE, DATE '2025-07-02') <= 7 THEN 'Same Week'
         WHEN date_diff('day', created_at::DATE, DATE '2025-07-02') <= 30 THEN 'Within Month'
         WHEN date_diff('day', created_at::DATE, DATE '2025-07-02') <= 90 THEN 'Within Quarter'
         ELSE 'Over Quarter' END AS complaint_age_bucket,
    latitude IS NOT NULL AND longitude IS NOT NULL AS has_geolocation,
    borough IS NOT NULL AS has_borough,
    extracted_at, source_filename, source_relation
FROM staged_complaints
