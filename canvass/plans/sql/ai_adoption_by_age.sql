SELECT age, CAST(count(*) FILTER (WHERE ai_select = 'Yes') AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS respondents,
       CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE ai_select = 'Yes')) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS percentage
FROM responses WHERE (age IS NOT NULL AND age <> 'NA') AND (ai_select IS NOT NULL AND ai_select <> 'NA') GROUP BY age
