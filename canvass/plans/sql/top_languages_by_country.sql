WITH c AS (SELECT country, lang, count(*) AS n FROM
  (SELECT country, unnest(list_transform(string_split(regexp_replace(language_have_worked_with, ';$', ''), ';'), lambda x: trim(x))) AS lang FROM responses WHERE (country IS NOT NULL AND country <> 'NA') AND (language_have_worked_with IS NOT NULL AND language_have_worked_with <> 'NA')) x
  GROUP BY country, lang),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, lang) AS rk FROM c)
SELECT country, CAST(rk AS INTEGER) AS rank, lang AS Language, CAST(n AS BIGINT) AS users FROM r WHERE rk <= 3
