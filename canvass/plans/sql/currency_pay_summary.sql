WITH p AS (SELECT trim(regexp_extract(currency, '^([^\t ]*)', 1)) AS code,
                  COALESCE(TRY_CAST(NULLIF(regexp_extract(comp_total, '^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE), 0.0) AS l, COALESCE(TRY_CAST(NULLIF(regexp_extract(converted_comp_yearly, '^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE), 0.0) AS u
           FROM responses WHERE (currency IS NOT NULL AND currency <> 'NA'))
SELECT code, CAST(count(*) AS BIGINT) AS respondents,
       CAST(count(*) FILTER (WHERE l > 0) AS BIGINT) AS local_n, round(median(l) FILTER (WHERE l > 0), 2) AS median_local,
       CAST(count(*) FILTER (WHERE u > 0) AS BIGINT) AS usd_n, round(median(u) FILTER (WHERE u > 0), 2) AS median_usd,
       round(median(l / u) FILTER (WHERE l > 0 AND u > 0), 6) AS median_ratio
FROM p GROUP BY code
