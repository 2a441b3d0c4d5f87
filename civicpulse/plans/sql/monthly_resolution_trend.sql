-- Monthly volume and resolution rate as a ratio of sums.
SELECT date_trunc('month', created_date)::DATE AS month, sum(total_complaints)::BIGINT AS complaints,
       (((2000 * sum(resolved_complaints) + sum(total_complaints)) // (2 * sum(total_complaints))) / 10.0)::DECIMAL(5,1) AS pct_resolved
FROM daily_summary GROUP BY 1
