-- Dashboard measures per borough_name from the daily summary.
SELECT borough_name, sum(total_complaints)::BIGINT AS complaints, sum(resolved_complaints)::BIGINT AS resolved,
       sum(open_complaints)::BIGINT AS open, sum(emergency_complaints)::BIGINT AS emergency,
       (((2000 * sum(resolved_complaints) + sum(total_complaints)) // (2 * sum(total_complaints))) / 10.0)::DECIMAL(5,1) AS pct_resolved
FROM daily_summary GROUP BY borough_name
