WITH r AS (SELECT org_size, TRY_CAST(trim(job_sat) AS BIGINT) AS js FROM responses
           WHERE (org_size IS NOT NULL AND org_size <> 'NA') AND regexp_full_match(trim(job_sat), '[0-9]+') AND TRY_CAST(trim(job_sat) AS BIGINT) BETWEEN 0 AND 10)
SELECT org_size, CAST(count(*) AS BIGINT) AS respondents, round(avg(js), 2) AS mean_jobsat,
       CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE js >= 8)) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS share_high FROM r GROUP BY org_size
