-- The newest 1000 staged complaints.
SELECT complaint_id, created_at, complaint_type, borough, status, agency_code
FROM staged_complaints ORDER BY created_at DESC, complaint_id ASC LIMIT 1000
