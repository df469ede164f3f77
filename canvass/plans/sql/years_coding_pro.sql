SELECT years_code_pro AS Pro_Experience, CAST(n AS BIGINT) AS Developer_Count, CASE WHEN sum(n) OVER () > 0 THEN CAST(((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 100.0 AS DOUBLE) END AS Percentage
FROM (SELECT years_code_pro, count(*) AS n FROM responses WHERE (years_code_pro IS NOT NULL AND years_code_pro <> 'NA') AND (TRUE) GROUP BY years_code_pro) t
