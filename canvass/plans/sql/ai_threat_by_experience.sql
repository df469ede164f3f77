WITH d AS (SELECT years_code_pro, ai_threat, count(*) AS n FROM responses
           WHERE years_code_pro IS NOT NULL AND years_code_pro <> 'NA'
             AND ai_threat IS NOT NULL AND ai_threat <> 'NA'
           GROUP BY years_code_pro, ai_threat),
g AS (SELECT *, sum(n) OVER (PARTITION BY years_code_pro) AS t FROM d)
SELECT years_code_pro, ai_threat, CAST(n AS BIGINT) AS respondents,
       CAST(((20000 * (n) + (t)) // (2 * (t))) / 100.0 AS DOUBLE) AS percent
FROM g
