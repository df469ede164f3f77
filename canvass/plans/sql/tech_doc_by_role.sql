WITH r AS (SELECT dev_type, list_transform(string_split(regexp_replace(tech_doc, ';$', ''), ';'), lambda x: trim(x)) AS t FROM responses WHERE (dev_type IS NOT NULL AND dev_type <> 'NA') AND (tech_doc IS NOT NULL AND tech_doc <> 'NA')),
g AS (SELECT dev_type, count(*) AS m FROM r GROUP BY dev_type),
l AS (SELECT dev_type, unnest(list_distinct(t)) AS label FROM r),
c AS (SELECT dev_type, label, count(*) AS n FROM l GROUP BY dev_type, label)
SELECT c.dev_type, c.label AS tech_doc, CAST(c.n AS BIGINT) AS respondents, CAST(g.m AS BIGINT) AS role_respondents, CASE WHEN g.m > 0 THEN CAST(((20000 * c.n + g.m) // (2 * g.m)) / 100.0 AS DOUBLE) END AS percent
FROM c JOIN g ON c.dev_type = g.dev_type
