WITH b AS (SELECT row_number() OVER () AS rid, list_sort(list_filter(list_distinct(list_transform(string_split(regexp_replace(language_have_worked_with, ';$', ''), ';'), lambda x: trim(x))), lambda x: x <> '')) AS items FROM responses WHERE (language_have_worked_with IS NOT NULL AND language_have_worked_with <> 'NA')),
n AS (SELECT count(*) AS n FROM b),
e AS (SELECT rid, unnest(items) AS item FROM b),
s AS (SELECT item, count(*) AS r FROM e GROUP BY item),
p AS (SELECT x.item AS label_a, y.item AS label_b, count(*) AS together FROM e x JOIN e y ON x.rid = y.rid AND x.item < y.item GROUP BY 1, 2)
SELECT label_a, label_b, CAST(together AS BIGINT) AS together, together / n.n AS support,
       together * n.n / (sa.r * sb.r) AS lift
FROM p JOIN s sa ON p.label_a = sa.item JOIN s sb ON p.label_b = sb.item, n
