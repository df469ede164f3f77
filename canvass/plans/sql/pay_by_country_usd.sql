SELECT country, CAST(count(*) AS BIGINT) AS respondents, round(avg(usd), 2) AS mean_usd,
       round(median(usd), 2) AS median_usd, min(usd) AS min_usd, max(usd) AS max_usd
FROM (SELECT *, COALESCE(TRY_CAST(NULLIF(regexp_extract(converted_comp_yearly, '^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE), 0.0) AS usd FROM responses WHERE (converted_comp_yearly IS NOT NULL AND converted_comp_yearly <> 'NA')) u WHERE (country IS NOT NULL AND country <> 'NA') AND usd > 0 GROUP BY country
