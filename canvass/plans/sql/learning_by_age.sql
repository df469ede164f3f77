SELECT age, label AS Learning_Method, CAST(n AS BIGINT) AS Respondent_Count,
       CASE WHEN sum(n) OVER (PARTITION BY age) > 0 THEN CAST(((20000 * n + sum(n) OVER (PARTITION BY age)) // (2 * sum(n) OVER (PARTITION BY age))) / 100.0 AS DOUBLE) END AS Percentage
FROM (SELECT age, label, count(*) AS n FROM
        (SELECT age, unnest(list_transform(string_split(regexp_replace(learn_code, ';$', ''), ';'), lambda x: trim(x))) AS label FROM responses
         WHERE (learn_code IS NOT NULL AND learn_code <> 'NA') AND age IS NOT NULL) t GROUP BY age, label) c
