SELECT country, round(avg(v), 2) AS Average_Salary, round(median(v), 2) AS Median_Salary
FROM (SELECT country, comp_total, COALESCE(TRY_CAST(NULLIF(regexp_extract(comp_total, '^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE), 0.0) AS v FROM responses WHERE country IS NOT NULL) p WHERE v > 0 GROUP BY country
