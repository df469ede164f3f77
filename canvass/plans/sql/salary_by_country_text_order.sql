WITH p AS (SELECT * FROM (SELECT country, comp_total, COALESCE(TRY_CAST(NULLIF(regexp_extract(comp_total, '^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE), 0.0) AS v FROM responses WHERE country IS NOT NULL) x WHERE v > 0),
r AS (SELECT country, v, row_number() OVER (PARTITION BY country ORDER BY comp_total COLLATE "binary", v) AS rn,
             count(*) OVER (PARTITION BY country) AS n FROM p),
m AS (SELECT country, avg(v) AS med FROM r WHERE rn IN ((n + 1) // 2, n // 2 + 1) GROUP BY country)
SELECT a.country, round(a.mean, 2) AS Average_Salary, round(m.med, 2) AS Median_Salary
FROM (SELECT country, avg(v) AS mean FROM p GROUP BY country) a JOIN m ON a.country = m.country
