WITH t AS (SELECT unnest(list_transform(string_split(regexp_replace(database_have_worked_with, ';$', ''), ';'), lambda x: trim(x))) AS label FROM responses WHERE (database_have_worked_with IS NOT NULL AND database_have_worked_with <> 'NA') AND (TRUE)),
d AS (SELECT count(*) AS d FROM responses WHERE (database_have_worked_with IS NOT NULL AND database_have_worked_with <> 'NA'))
SELECT label AS DatabaseName, CAST(count(*) AS BIGINT) AS users, CASE WHEN max(d.d) > 0 THEN CAST(((20000 * count(*) + max(d.d)) // (2 * max(d.d))) / 100.0 AS DOUBLE) END AS percentage
FROM t, d GROUP BY label
