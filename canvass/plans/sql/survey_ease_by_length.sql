SELECT survey_length, survey_ease, CAST(n AS BIGINT) AS respondents, CASE WHEN sum(n) OVER (PARTITION BY survey_length) > 0 THEN CAST(((20000 * (n) + (sum(n) OVER (PARTITION BY survey_length))) // (2 * (sum(n) OVER (PARTITION BY survey_length)))) / 100.0 AS DOUBLE) END AS percent
FROM (SELECT survey_length, survey_ease, count(*) AS n FROM responses WHERE (survey_length IS NOT NULL AND survey_length <> 'NA') AND (survey_ease IS NOT NULL AND survey_ease <> 'NA') GROUP BY survey_length, survey_ease) t
