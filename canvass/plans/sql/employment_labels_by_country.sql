WITH r AS (SELECT country, list_distinct(list_transform(string_split(regexp_replace(employment, ';$', ''), ';'), lambda x: trim(x))) AS labels
           FROM responses WHERE (country IS NOT NULL AND country <> 'NA') AND (employment IS NOT NULL AND employment <> 'NA')),
d AS (SELECT country, count(*) AS d FROM r GROUP BY country),
c AS (SELECT country, unnest(labels) AS label FROM r)
SELECT c.country, label AS employment, CAST(count(*) AS BIGINT) AS respondents, CASE WHEN max(d.d) > 0 THEN CAST(((20000 * count(*) + max(d.d)) // (2 * max(d.d))) / 100.0 AS DOUBLE) END AS Percentage
FROM c JOIN d ON c.country = d.country GROUP BY c.country, label
