SELECT org_size AS Organization_Size, CAST(n AS BIGINT) AS users, CASE WHEN sum(n) OVER () > 0 THEN CAST(((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 100.0 AS DOUBLE) END AS Percentage
FROM (SELECT org_size, count(*) AS n FROM responses WHERE (org_size IS NOT NULL AND org_size <> 'NA') AND (TRUE) GROUP BY org_size) t
