SELECT label AS Learning_Method, CAST(n AS BIGINT) AS Respondent_Count, CASE WHEN total > 0 THEN CAST(((20000 * n + total) // (2 * total)) / 100.0 AS DOUBLE) END AS Percentage
FROM (SELECT label, count(*) AS n, sum(count(*)) OVER () AS total
      FROM (SELECT unnest(list_transform(string_split(regexp_replace(learn_code_online, ';$', ''), ';'), lambda x: trim(x))) AS label FROM responses WHERE (learn_code_online IS NOT NULL AND learn_code_online <> 'NA') AND (TRUE)) t GROUP BY label) c
ORDER BY Respondent_Count DESC, Learning_Method ASC LIMIT 10
