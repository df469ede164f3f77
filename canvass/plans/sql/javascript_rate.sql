SELECT CAST(hits AS BIGINT) AS JS_user, CASE WHEN base > 0 THEN CAST(((20000 * hits + base) // (2 * base)) / 100.0 AS DOUBLE) END AS JS_perc
FROM (SELECT count(*) FILTER (WHERE (contains(lower(language_have_worked_with), 'javascript')) AND (language_have_worked_with IS NOT NULL)) AS hits,
             count(*) FILTER (WHERE language_have_worked_with IS NOT NULL) AS base
      FROM responses) t
