-- Complaint types missing from the lookup, with their staged volume.
SELECT d.complaint_type, count(*)::BIGINT AS staged_rows
FROM dim_complaint_type d JOIN staged_complaints s ON s.complaint_type = d.complaint_type
WHERE d.is_missing_metadata GROUP BY d.complaint_type
