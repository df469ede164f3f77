WITH b AS (SELECT row_number() OVER () AS rid, list_sort(list_filter(list_distinct(list_transform(string_split(regexp_replace(language_have_worked_with, ';$', ''), ';'), lambda x: trim(x))), lambda x: x <> '')) AS items FROM responses WHERE (language_have_worked_with IS NOT NULL AND language_have_worked_with <> 'NA')),
n AS (SELECT count(*) AS n FROM b),
e AS (SELECT rid, unnest(items) AS item FROM b),
s1 AS (SELECT [item] AS itemset, count(*) AS r FROM e GROUP BY item),
s2 AS (SELECT [x.item, y.item] AS itemset, count(*) AS r FROM e x JOIN e y ON x.rid = y.rid AND x.item < y.item GROUP BY x.item, y.item),
s3 AS (SELECT [x.item, y.item, z.item] AS itemset, count(*) AS r FROM e x JOIN e y ON x.rid = y.rid AND x.item < y.item
       JOIN e z ON z.rid = x.rid AND y.item < z.item GROUP BY x.item, y.item, z.item),
a AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3)
SELECT itemset, CAST(len(itemset) AS INTEGER) AS size, CAST(r AS BIGINT) AS rows, r / n.n AS support
FROM a, n WHERE r >= 0.05 * n.n
