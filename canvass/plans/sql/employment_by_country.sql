SELECT country, employment AS employment, CAST(n AS BIGINT) AS Respondent_Count, CASE WHEN sum(n) OVER (PARTITION BY country) > 0 THEN CAST(((20000 * n + sum(n) OVER (PARTITION BY country)) // (2 * sum(n) OVER (PARTITION BY country))) / 100.0 AS DOUBLE) END AS Percentage
FROM (SELECT country, employment, count(*) AS n FROM responses WHERE (employment IS NOT NULL AND employment <> 'NA') AND ((country IS NOT NULL AND country <> 'NA')) GROUP BY country, employment) t
