WITH r AS (SELECT unnest(list_distinct(list_transform(string_split(regexp_replace(dev_type, ';$', ''), ';'), lambda x: trim(x)))) AS dev_type, ai_select
           FROM responses WHERE (dev_type IS NOT NULL AND dev_type <> 'NA') AND (ai_select IS NOT NULL AND ai_select <> 'NA'))
SELECT dev_type, CAST(count(*) FILTER (WHERE ai_select = 'Yes') AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS respondents,
       CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE ai_select = 'Yes')) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS percentage
FROM r GROUP BY dev_type
