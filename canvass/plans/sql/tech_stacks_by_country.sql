WITH c AS (SELECT country, stack, count(*) AS n
  FROM (SELECT country, concat_ws(' | ', CASE WHEN (language_have_worked_with IS NOT NULL AND language_have_worked_with <> 'NA') THEN language_have_worked_with END, CASE WHEN (database_have_worked_with IS NOT NULL AND database_have_worked_with <> 'NA') THEN database_have_worked_with END, CASE WHEN (webframe_have_worked_with IS NOT NULL AND webframe_have_worked_with <> 'NA') THEN webframe_have_worked_with END, CASE WHEN (tools_tech_have_worked_with IS NOT NULL AND tools_tech_have_worked_with <> 'NA') THEN tools_tech_have_worked_with END, CASE WHEN (platform_have_worked_with IS NOT NULL AND platform_have_worked_with <> 'NA') THEN platform_have_worked_with END, CASE WHEN (embedded_have_worked_with IS NOT NULL AND embedded_have_worked_with <> 'NA') THEN embedded_have_worked_with END, CASE WHEN (misc_tech_have_worked_with IS NOT NULL AND misc_tech_have_worked_with <> 'NA') THEN misc_tech_have_worked_with END, CASE WHEN (ai_search_dev_have_worked_with IS NOT NULL AND ai_search_dev_have_worked_with <> 'NA') THEN ai_search_dev_have_worked_with END) AS stack FROM responses
        WHERE contains(lower(employment), 'full-time') AND (country IS NOT NULL AND country <> 'NA') AND ((language_have_worked_with IS NOT NULL AND language_have_worked_with <> 'NA') OR (database_have_worked_with IS NOT NULL AND database_have_worked_with <> 'NA') OR (webframe_have_worked_with IS NOT NULL AND webframe_have_worked_with <> 'NA') OR (tools_tech_have_worked_with IS NOT NULL AND tools_tech_have_worked_with <> 'NA') OR (platform_have_worked_with IS NOT NULL AND platform_have_worked_with <> 'NA') OR (embedded_have_worked_with IS NOT NULL AND embedded_have_worked_with <> 'NA') OR (misc_tech_have_worked_with IS NOT NULL AND misc_tech_have_worked_with <> 'NA') OR (ai_search_dev_have_worked_with IS NOT NULL AND ai_search_dev_have_worked_with <> 'NA'))) t
  GROUP BY country, stack),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, stack ASC) AS rk FROM c)
SELECT country, CAST(rk AS INTEGER) AS rank, stack AS Tech_Stack, CAST(n AS BIGINT) AS Users FROM r WHERE rk <= 3
