SELECT country,
       CAST(count(*) FILTER (WHERE (attention_check IS NOT NULL AND attention_check <> 'NA') AND attention_check <> 'Apples') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE (attention_check IS NOT NULL AND attention_check <> 'NA')) AS BIGINT) AS answered,
       CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN count(*) FILTER (WHERE (attention_check IS NOT NULL AND attention_check <> 'NA')) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (attention_check IS NOT NULL AND attention_check <> 'NA') AND attention_check <> 'Apples')) + (count(*) FILTER (WHERE (attention_check IS NOT NULL AND attention_check <> 'NA')))) // (2 * (count(*) FILTER (WHERE (attention_check IS NOT NULL AND attention_check <> 'NA'))))) / 100.0 AS DOUBLE) END AS failed_percent
FROM responses GROUP BY country
