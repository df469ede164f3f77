SELECT ed_level, CAST(count(*) AS BIGINT) AS respondents, round(avg(usd), 2) AS mean_usd,
       round(median(usd), 2) AS median_usd
FROM (SELECT ed_level, COALESCE(TRY_CAST(NULLIF(regexp_extract(converted_comp_yearly, '^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE), 0.0) AS usd
      FROM responses
      WHERE converted_comp_yearly IS NOT NULL AND converted_comp_yearly <> 'NA'
        AND ed_level IS NOT NULL AND ed_level <> 'NA') u
WHERE usd > 0 GROUP BY ed_level
