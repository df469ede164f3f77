SELECT label AS Learning_Method, CAST(n AS BIGINT) AS Respondent_Count, CASE WHEN sum(n) OVER () > 0 THEN CAST(((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 100.0 AS DOUBLE) END AS Percentage
FROM (SELECT label, count(*) AS n FROM (SELECT unnest(list_transform(string_split(regexp_replace(learn_code, ';$', ''), ';'), lambda x: trim(x))) AS label FROM responses WHERE (learn_code IS NOT NULL AND learn_code <> 'NA') AND (TRUE)) t GROUP BY label) c
