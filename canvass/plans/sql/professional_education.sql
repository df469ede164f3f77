SELECT ed_level AS ed_level, CAST(n AS BIGINT) AS Count, CASE WHEN sum(n) OVER () > 0 THEN CAST(((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 100.0 AS DOUBLE) END AS Percentage
FROM (SELECT ed_level, count(*) AS n FROM responses WHERE (ed_level IS NOT NULL AND ed_level <> 'NA') AND (contains(lower(main_branch), 'developer by profession')) GROUP BY ed_level) t
