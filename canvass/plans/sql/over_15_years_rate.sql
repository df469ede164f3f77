SELECT CASE WHEN base > 0 THEN CAST(((20000 * hits + base) // (2 * base)) / 100.0 AS DOUBLE) END AS Percentage_More_Than_15
FROM (SELECT count(*) FILTER (WHERE COALESCE(TRY_CAST(NULLIF(regexp_extract(years_code, '^ *\+?([0-9]+)', 1), '') AS BIGINT), 0) > 15 OR contains(lower(years_code), 'or more')) AS hits,
             count(*) AS base
      FROM responses WHERE (years_code IS NOT NULL AND years_code <> 'NA')) t
