WITH r AS (SELECT * FROM responses WHERE (country IS NOT NULL AND country <> 'NA')),
b AS (SELECT country, count(*) AS n, count(DISTINCT response_id) AS ids, count(*) FILTER (WHERE contains(lower(main_branch), 'developer by profession')) AS pro FROM r GROUP BY country),
m AS (SELECT country, median(u) AS med FROM (SELECT country, COALESCE(TRY_CAST(NULLIF(regexp_extract(converted_comp_yearly, '^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE), 0.0) AS u FROM r WHERE (converted_comp_yearly IS NOT NULL AND converted_comp_yearly <> 'NA')) x WHERE u > 0 GROUP BY country),
t AS (SELECT country, lang, count(*) AS c FROM (SELECT country, unnest(list_transform(string_split(regexp_replace(language_have_worked_with, ';$', ''), ';'), lambda x: trim(x))) AS lang FROM r WHERE language_have_worked_with IS NOT NULL AND language_have_worked_with <> 'NA') x GROUP BY country, lang),
top AS (SELECT country, lang FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY c DESC, lang) AS rk FROM t) y WHERE rk = 1)
SELECT b.country, CAST(n AS BIGINT) AS respondents, CAST(ids AS BIGINT) AS distinct_ids, CASE WHEN n > 0 THEN CAST(((20000 * (pro) + (n)) // (2 * (n))) / 100.0 AS DOUBLE) END AS professional_percent,
       round(m.med, 2) AS median_usd, top.lang AS top_language
FROM b LEFT JOIN m ON b.country = m.country LEFT JOIN top ON b.country = top.country
