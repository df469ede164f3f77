SELECT years_code_pro, CAST(count(*) AS BIGINT) AS respondents, round(avg(usd), 2) AS mean_usd,
       round(median(usd), 2) AS median_usd,
       CAST(row_number() OVER (ORDER BY octet_length(encode(years_code_pro)), years_code_pro COLLATE "binary") AS INTEGER) AS sort_rank
FROM (SELECT *, COALESCE(TRY_CAST(NULLIF(regexp_extract(converted_comp_yearly, '^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE), 0.0) AS usd FROM responses WHERE (converted_comp_yearly IS NOT NULL AND converted_comp_yearly <> 'NA')) u WHERE (years_code_pro IS NOT NULL AND years_code_pro <> 'NA') AND usd > 0 GROUP BY years_code_pro
