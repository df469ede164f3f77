SELECT country, CAST(js AS BIGINT) AS JS_user, CAST(base AS BIGINT) AS base, CASE WHEN base > 0 THEN CAST(((20000 * js + base) // (2 * base)) / 100.0 AS DOUBLE) END AS JS_perc
FROM (SELECT country,
             count(*) FILTER (WHERE contains(lower(language_have_worked_with), 'javascript')) AS js,
             count(*) FILTER (WHERE language_have_worked_with IS NOT NULL) AS base
      FROM responses WHERE country IS NOT NULL GROUP BY country) t
