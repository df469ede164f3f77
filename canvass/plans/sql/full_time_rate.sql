SELECT CAST(hits AS BIGINT) AS total_employed, CASE WHEN base > 0 THEN CAST(((20000 * hits + base) // (2 * base)) / 100.0 AS DOUBLE) END AS Perc_emp
FROM (SELECT count(*) FILTER (WHERE (employment = 'Employed, full-time') AND (employment IS NOT NULL)) AS hits,
             count(*) FILTER (WHERE employment IS NOT NULL) AS base
      FROM responses) t
