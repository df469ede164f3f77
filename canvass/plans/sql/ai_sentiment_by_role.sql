WITH r AS (SELECT unnest(list_distinct(list_transform(string_split(regexp_replace(dev_type, ';$', ''), ';'), lambda x: trim(x)))) AS dev_type, ai_sent FROM responses WHERE (dev_type IS NOT NULL AND dev_type <> 'NA') AND (ai_sent IS NOT NULL AND ai_sent <> 'NA')),
c AS (SELECT dev_type, ai_sent, count(*) AS n FROM r GROUP BY dev_type, ai_sent)
SELECT dev_type, ai_sent, CAST(n AS BIGINT) AS respondents, CASE WHEN sum(n) OVER (PARTITION BY dev_type) > 0 THEN CAST(((20000 * (n) + (sum(n) OVER (PARTITION BY dev_type))) // (2 * (sum(n) OVER (PARTITION BY dev_type)))) / 100.0 AS DOUBLE) END AS percent FROM c
