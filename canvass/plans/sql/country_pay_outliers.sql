WITH p AS (SELECT response_id, country, COALESCE(TRY_CAST(NULLIF(regexp_extract(converted_comp_yearly, '^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE), 0.0) AS usd FROM responses
           WHERE response_id IS NOT NULL AND (country IS NOT NULL AND country <> 'NA') AND (converted_comp_yearly IS NOT NULL AND converted_comp_yearly <> 'NA')),
q AS (SELECT * FROM p WHERE usd > 0),
m AS (SELECT country, median(usd) AS med FROM q GROUP BY country)
SELECT q.response_id, q.country, q.usd, m.med AS country_median, q.usd / m.med AS ratio
FROM q JOIN m ON q.country = m.country WHERE q.usd > 10 * m.med OR q.usd < m.med / 10
