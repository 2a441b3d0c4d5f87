-- Kaplan-Meier estimate of the share of complaints still open after each hour, per category.
WITH timed AS (
  SELECT t.category, e.response_time_hours IS NOT NULL AS is_closed,
         CASE WHEN e.response_time_hours IS NOT NULL THEN e.response_time_hours
              WHEN e.closed_at IS NULL AND e.extracted_at >= e.created_at THEN date_diff('hour', e.created_at, e.extracted_at) END AS hours
  FROM enriched_complaints e JOIN dim_complaint_type t ON t.complaint_type = coalesce(e.complaint_type, 'Unknown')
), by_hour AS (
  SELECT category, hours, count(*) AS n, count_if(is_closed) AS closed FROM timed WHERE hours IS NOT NULL GROUP BY ALL
), risk AS (
  SELECT category, hours, closed, sum(n) OVER (PARTITION BY category ORDER BY hours DESC) AS at_risk FROM by_hour
)
SELECT category, hours::BIGINT AS hours, at_risk::BIGINT AS at_risk, closed::BIGINT AS closed,
       product(1 - closed / at_risk) OVER (PARTITION BY category ORDER BY hours)::DOUBLE AS share_open
FROM risk WHERE closed > 0
