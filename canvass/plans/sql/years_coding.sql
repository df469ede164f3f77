SELECT years_code AS Experience_Overall, CAST(n AS BIGINT) AS Developer_Count, CASE WHEN sum(n) OVER () > 0 THEN CAST(((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 100.0 AS DOUBLE) END AS Percentage
FROM (SELECT years_code, count(*) AS n FROM responses WHERE (years_code IS NOT NULL AND years_code <> 'NA') AND (TRUE) GROUP BY years_code) t
