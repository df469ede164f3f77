WITH r AS (SELECT unnest(list_distinct(list_transform(string_split(regexp_replace(dev_type, ';$', ''), ';'), lambda x: trim(x)))) AS dev_type, CAST(COALESCE(TRY_CAST(NULLIF(regexp_extract(years_code_pro, '^ *\+?([0-9]+)', 1), '') AS BIGINT), 0) AS DOUBLE) AS y
           FROM responses WHERE (dev_type IS NOT NULL AND dev_type <> 'NA') AND (years_code_pro IS NOT NULL AND years_code_pro <> 'NA'))
SELECT dev_type, CAST(count(*) AS BIGINT) AS respondents, round(avg(y), 2) AS mean_years, round(median(y), 2) AS median_years
FROM r GROUP BY dev_type
