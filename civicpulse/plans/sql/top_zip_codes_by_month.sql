-- Top ten ZIP codes per month, ties kept.
SELECT * FROM (
  SELECT created_month, incident_zip, complaints,
         (rank() OVER (PARTITION BY created_month ORDER BY complaints DESC))::INTEGER AS rank
  FROM (SELECT date_trunc('month', created_at)::DATE AS created_month, incident_zip, count(*)::BIGINT AS complaints
        FROM staged_complaints WHERE incident_zip IS NOT NULL GROUP BY ALL)
) WHERE rank <= 10
