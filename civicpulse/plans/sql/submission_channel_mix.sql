-- Share of complaints by submission channel per month.
SELECT created_month, submission_channel, complaints,
       complaints / sum(complaints) OVER (PARTITION BY created_month) AS share
FROM (SELECT created_month, submission_channel, count(*)::BIGINT AS complaints
      FROM enriched_complaints GROUP BY created_month, submission_channel)
