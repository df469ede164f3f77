SELECT 'total_responses' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT CAST(count(response_id) AS BIGINT) AS responses FROM responses
) AS total_responses_rows
UNION ALL
SELECT 'top_countries' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT CAST(count(response_id) AS BIGINT) AS responses, country
FROM responses GROUP BY country
ORDER BY responses DESC, country ASC NULLS LAST LIMIT 5
) AS top_countries_rows
UNION ALL
SELECT 'full_time_rate' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT CAST(hits AS BIGINT) AS total_employed, CASE WHEN base > 0 THEN CAST(((20000 * hits + base) // (2 * base)) / 100.0 AS DOUBLE) END AS Perc_emp
FROM (SELECT count(*) FILTER (WHERE (employment = 'Employed, full-time') AND (employment IS NOT NULL)) AS hits,
             count(*) FILTER (WHERE employment IS NOT NULL) AS base
      FROM responses) t
) AS full_time_rate_rows
UNION ALL
SELECT 'javascript_rate' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT CAST(hits AS BIGINT) AS JS_user, CASE WHEN base > 0 THEN CAST(((20000 * hits + base) // (2 * base)) / 100.0 AS DOUBLE) END AS JS_perc
FROM (SELECT count(*) FILTER (WHERE (contains(lower(language_have_worked_with), 'javascript')) AND (language_have_worked_with IS NOT NULL)) AS hits,
             count(*) FILTER (WHERE language_have_worked_with IS NOT NULL) AS base
      FROM responses) t
) AS javascript_rate_rows
UNION ALL
SELECT 'account_rate' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT CAST(hits AS BIGINT) AS user_acc, CASE WHEN base > 0 THEN CAST(((20000 * hits + base) // (2 * base)) / 100.0 AS DOUBLE) END AS acc_per
FROM (SELECT count(*) FILTER (WHERE (so_account = 'Yes') AND (so_account IS NOT NULL)) AS hits,
             count(*) FILTER (WHERE so_account IS NOT NULL) AS base
      FROM responses) t
) AS account_rate_rows
UNION ALL
SELECT 'top_role_by_country' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
WITH t AS (
  SELECT country, unnest(list_transform(string_split(regexp_replace(dev_type, ';$', ''), ';'), lambda x: trim(x))) AS role
  FROM responses WHERE dev_type IS NOT NULL AND country IS NOT NULL),
c AS (SELECT country, role, count(*) AS n FROM t GROUP BY country, role),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, role ASC) AS rk FROM c)
SELECT country, role AS Most_Common_DevType, CAST(n AS BIGINT) AS CountPerDevType FROM r WHERE rk = 1
) AS top_role_by_country_rows
UNION ALL
SELECT 'database_usage' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
WITH t AS (SELECT unnest(list_transform(string_split(regexp_replace(database_have_worked_with, ';$', ''), ';'), lambda x: trim(x))) AS label FROM responses WHERE (database_have_worked_with IS NOT NULL AND database_have_worked_with <> 'NA') AND (TRUE)),
d AS (SELECT count(*) AS d FROM responses WHERE (database_have_worked_with IS NOT NULL AND database_have_worked_with <> 'NA'))
SELECT label AS DatabaseName, CAST(count(*) AS BIGINT) AS users, CASE WHEN max(d.d) > 0 THEN CAST(((20000 * count(*) + max(d.d)) // (2 * max(d.d))) / 100.0 AS DOUBLE) END AS percentage
FROM t, d GROUP BY label
) AS database_usage_rows
UNION ALL
SELECT 'admired_vs_desired' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT label AS Technology, admired_percent AS Admired_Percent, desired_percent AS Desired_Percent
FROM (WITH l AS (SELECT unnest(list_transform(string_split(regexp_replace(webframe_admired, ';$', ''), ';'), lambda x: trim(x))) AS label FROM responses WHERE (webframe_admired IS NOT NULL AND webframe_admired <> 'NA') AND (TRUE)), r AS (SELECT unnest(list_transform(string_split(regexp_replace(webframe_want_to_work_with, ';$', ''), ';'), lambda x: trim(x))) AS label FROM responses WHERE (webframe_want_to_work_with IS NOT NULL AND webframe_want_to_work_with <> 'NA') AND (TRUE)),
lc AS (SELECT label, count(*) AS n FROM l GROUP BY label),
rc AS (SELECT label, count(*) AS n FROM r GROUP BY label),
lt AS (SELECT count(*) AS t FROM l), rt AS (SELECT count(*) AS t FROM r),
labels AS (SELECT label FROM lc UNION SELECT label FROM rc)
SELECT labels.label AS label,
       CAST(coalesce(lc.n, 0) AS BIGINT) AS admired_count,
       CASE WHEN coalesce(lc.n, 0) = 0 THEN 0.0 ELSE CASE WHEN lt.t > 0 THEN CAST(((20000 * lc.n + lt.t) // (2 * lt.t)) / 100.0 AS DOUBLE) END END AS admired_percent,
       CAST(coalesce(rc.n, 0) AS BIGINT) AS desired_count,
       CASE WHEN coalesce(rc.n, 0) = 0 THEN 0.0 ELSE CASE WHEN rt.t > 0 THEN CAST(((20000 * rc.n + rt.t) // (2 * rt.t)) / 100.0 AS DOUBLE) END END AS desired_percent
FROM labels LEFT JOIN lc ON labels.label = lc.label LEFT JOIN rc ON labels.label = rc.label, lt, rt) s
ORDER BY Desired_Percent DESC, Admired_Percent DESC, Technology ASC LIMIT 10
) AS admired_vs_desired_rows
UNION ALL
SELECT 'salary_by_country' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT country, round(avg(v), 2) AS Average_Salary, round(median(v), 2) AS Median_Salary
FROM (SELECT country, comp_total, COALESCE(TRY_CAST(NULLIF(regexp_extract(comp_total, '^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE), 0.0) AS v FROM responses WHERE country IS NOT NULL) p WHERE v > 0 GROUP BY country
) AS salary_by_country_rows
UNION ALL
SELECT 'top_paying_countries' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT country, round(avg(v), 2) AS AvgSalary
FROM (SELECT country, comp_total, COALESCE(TRY_CAST(NULLIF(regexp_extract(comp_total, '^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE), 0.0) AS v FROM responses WHERE country IS NOT NULL) p WHERE v > 0 GROUP BY country ORDER BY AvgSalary DESC, country ASC LIMIT 10
) AS top_paying_countries_rows
UNION ALL
SELECT 'ai_tools_by_segment' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT tool AS AI_Tool, user_type AS User_Type, CAST(count(*) AS BIGINT) AS Count
FROM (SELECT CASE WHEN contains(lower(main_branch), 'developer by profession') THEN 'Professional' ELSE 'Learners' END AS user_type,
             unnest(list_transform(string_split(regexp_replace(ai_search_dev_admired, ';$', ''), ';'), lambda x: trim(x))) AS tool
      FROM responses WHERE (ai_search_dev_admired IS NOT NULL AND ai_search_dev_admired <> 'NA')) t
GROUP BY tool, user_type
) AS ai_tools_by_segment_rows
UNION ALL
SELECT 'role_by_employment' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
WITH r AS (SELECT list_transform(string_split(regexp_replace(dev_type, ';$', ''), ';'), lambda x: trim(x)) AS roles, list_transform(string_split(regexp_replace(employment, ';$', ''), ';'), lambda x: trim(x)) AS emps
           FROM responses WHERE dev_type IS NOT NULL AND employment IS NOT NULL),
p AS (SELECT role, unnest(emps) AS emp FROM (SELECT unnest(roles) AS role, emps FROM r) x),
c AS (SELECT role, emp, count(*) AS n FROM p GROUP BY role, emp)
SELECT role AS DevRole, emp AS EmploymentType, CAST(n AS BIGINT) AS Count,
       CASE WHEN sum(n) OVER (PARTITION BY role) > 0 THEN CAST(((20000 * n + sum(n) OVER (PARTITION BY role)) // (2 * sum(n) OVER (PARTITION BY role))) / 100.0 AS DOUBLE) END AS Percentage_Per_Role FROM c
) AS role_by_employment_rows
UNION ALL
SELECT 'top_tech_stacks' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT stack AS Tech_Stack, CAST(count(*) AS BIGINT) AS Users
FROM (SELECT concat_ws(' | ', CASE WHEN (language_have_worked_with IS NOT NULL AND language_have_worked_with <> 'NA') THEN language_have_worked_with END, CASE WHEN (database_have_worked_with IS NOT NULL AND database_have_worked_with <> 'NA') THEN database_have_worked_with END, CASE WHEN (webframe_have_worked_with IS NOT NULL AND webframe_have_worked_with <> 'NA') THEN webframe_have_worked_with END, CASE WHEN (tools_tech_have_worked_with IS NOT NULL AND tools_tech_have_worked_with <> 'NA') THEN tools_tech_have_worked_with END, CASE WHEN (platform_have_worked_with IS NOT NULL AND platform_have_worked_with <> 'NA') THEN platform_have_worked_with END, CASE WHEN (embedded_have_worked_with IS NOT NULL AND embedded_have_worked_with <> 'NA') THEN embedded_have_worked_with END, CASE WHEN (misc_tech_have_worked_with IS NOT NULL AND misc_tech_have_worked_with <> 'NA') THEN misc_tech_have_worked_with END, CASE WHEN (ai_search_dev_have_worked_with IS NOT NULL AND ai_search_dev_have_worked_with <> 'NA') THEN ai_search_dev_have_worked_with END) AS stack FROM responses
      WHERE contains(lower(employment), 'full-time') AND ((language_have_worked_with IS NOT NULL AND language_have_worked_with <> 'NA') OR (database_have_worked_with IS NOT NULL AND database_have_worked_with <> 'NA') OR (webframe_have_worked_with IS NOT NULL AND webframe_have_worked_with <> 'NA') OR (tools_tech_have_worked_with IS NOT NULL AND tools_tech_have_worked_with <> 'NA') OR (platform_have_worked_with IS NOT NULL AND platform_have_worked_with <> 'NA') OR (embedded_have_worked_with IS NOT NULL AND embedded_have_worked_with <> 'NA') OR (misc_tech_have_worked_with IS NOT NULL AND misc_tech_have_worked_with <> 'NA') OR (ai_search_dev_have_worked_with IS NOT NULL AND ai_search_dev_have_worked_with <> 'NA'))) t
GROUP BY stack ORDER BY Users DESC, Tech_Stack ASC LIMIT 10
) AS top_tech_stacks_rows
UNION ALL
SELECT 'professional_education' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT ed_level AS ed_level, CAST(n AS BIGINT) AS Count, CASE WHEN sum(n) OVER () > 0 THEN CAST(((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 100.0 AS DOUBLE) END AS Percentage
FROM (SELECT ed_level, count(*) AS n FROM responses WHERE (ed_level IS NOT NULL AND ed_level <> 'NA') AND (contains(lower(main_branch), 'developer by profession')) GROUP BY ed_level) t
) AS professional_education_rows
UNION ALL
SELECT 'learning_by_age' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT age, label AS Learning_Method, CAST(n AS BIGINT) AS Respondent_Count,
       CASE WHEN sum(n) OVER (PARTITION BY age) > 0 THEN CAST(((20000 * n + sum(n) OVER (PARTITION BY age)) // (2 * sum(n) OVER (PARTITION BY age))) / 100.0 AS DOUBLE) END AS Percentage
FROM (SELECT age, label, count(*) AS n FROM
        (SELECT age, unnest(list_transform(string_split(regexp_replace(learn_code, ';$', ''), ';'), lambda x: trim(x))) AS label FROM responses
         WHERE (learn_code IS NOT NULL AND learn_code <> 'NA') AND age IS NOT NULL) t GROUP BY age, label) c
) AS learning_by_age_rows
UNION ALL
SELECT 'learning_methods' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT label AS Learning_Method, CAST(n AS BIGINT) AS Respondent_Count, CASE WHEN sum(n) OVER () > 0 THEN CAST(((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 100.0 AS DOUBLE) END AS Percentage
FROM (SELECT label, count(*) AS n FROM (SELECT unnest(list_transform(string_split(regexp_replace(learn_code, ';$', ''), ';'), lambda x: trim(x))) AS label FROM responses WHERE (learn_code IS NOT NULL AND learn_code <> 'NA') AND (TRUE)) t GROUP BY label) c
) AS learning_methods_rows
UNION ALL
SELECT 'years_coding' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT years_code AS Experience_Overall, CAST(n AS BIGINT) AS Developer_Count, CASE WHEN sum(n) OVER () > 0 THEN CAST(((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 100.0 AS DOUBLE) END AS Percentage
FROM (SELECT years_code, count(*) AS n FROM responses WHERE (years_code IS NOT NULL AND years_code <> 'NA') AND (TRUE) GROUP BY years_code) t
) AS years_coding_rows
UNION ALL
SELECT 'years_coding_pro' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT years_code_pro AS Pro_Experience, CAST(n AS BIGINT) AS Developer_Count, CASE WHEN sum(n) OVER () > 0 THEN CAST(((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 100.0 AS DOUBLE) END AS Percentage
FROM (SELECT years_code_pro, count(*) AS n FROM responses WHERE (years_code_pro IS NOT NULL AND years_code_pro <> 'NA') AND (TRUE) GROUP BY years_code_pro) t
) AS years_coding_pro_rows
UNION ALL
SELECT 'over_15_years_rate' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT CASE WHEN base > 0 THEN CAST(((20000 * hits + base) // (2 * base)) / 100.0 AS DOUBLE) END AS Percentage_More_Than_15
FROM (SELECT count(*) FILTER (WHERE COALESCE(TRY_CAST(NULLIF(regexp_extract(years_code, '^ *\+?([0-9]+)', 1), '') AS BIGINT), 0) > 15 OR contains(lower(years_code), 'or more')) AS hits,
             count(*) AS base
      FROM responses WHERE (years_code IS NOT NULL AND years_code <> 'NA')) t
) AS over_15_years_rate_rows
UNION ALL
SELECT 'learner_languages' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT label AS method, CAST(count(*) AS BIGINT) AS user_count
FROM (SELECT unnest(list_transform(string_split(regexp_replace(language_have_worked_with, ';$', ''), ';'), lambda x: trim(x))) AS label FROM responses WHERE (language_have_worked_with IS NOT NULL AND language_have_worked_with <> 'NA') AND ((contains(lower(main_branch), 'student') OR contains(lower(main_branch), 'learning to code')))) t GROUP BY label
) AS learner_languages_rows
UNION ALL
SELECT 'professional_ides' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT label AS tools_tech, CAST(count(*) AS BIGINT) AS user_count
FROM (SELECT unnest(list_transform(string_split(regexp_replace(new_collab_tools_have_worked_with, ';$', ''), ';'), lambda x: trim(x))) AS label FROM responses WHERE (new_collab_tools_have_worked_with IS NOT NULL AND new_collab_tools_have_worked_with <> 'NA') AND (contains(lower(main_branch), 'developer by profession'))) t GROUP BY label
ORDER BY user_count DESC, tools_tech ASC LIMIT 3
) AS professional_ides_rows
UNION ALL
SELECT 'os_personal_vs_work' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT label AS Operating_System, personal_count AS Personal_Users, personal_percent AS Personal_Percent,
       professional_count AS Professional_Users, professional_percent AS Professional_Percent
FROM (WITH l AS (SELECT unnest(list_transform(string_split(regexp_replace(op_sys_personal_use, ';$', ''), ';'), lambda x: trim(x))) AS label FROM responses WHERE (op_sys_personal_use IS NOT NULL AND op_sys_personal_use <> 'NA') AND (TRUE)), r AS (SELECT unnest(list_transform(string_split(regexp_replace(op_sys_professional_use, ';$', ''), ';'), lambda x: trim(x))) AS label FROM responses WHERE (op_sys_professional_use IS NOT NULL AND op_sys_professional_use <> 'NA') AND (TRUE)),
lc AS (SELECT label, count(*) AS n FROM l GROUP BY label),
rc AS (SELECT label, count(*) AS n FROM r GROUP BY label),
lt AS (SELECT count(*) AS t FROM l), rt AS (SELECT count(*) AS t FROM r),
labels AS (SELECT label FROM lc UNION SELECT label FROM rc)
SELECT labels.label AS label,
       CAST(coalesce(lc.n, 0) AS BIGINT) AS personal_count,
       CASE WHEN coalesce(lc.n, 0) = 0 THEN 0.0 ELSE CASE WHEN lt.t > 0 THEN CAST(((20000 * lc.n + lt.t) // (2 * lt.t)) / 100.0 AS DOUBLE) END END AS personal_percent,
       CAST(coalesce(rc.n, 0) AS BIGINT) AS professional_count,
       CASE WHEN coalesce(rc.n, 0) = 0 THEN 0.0 ELSE CASE WHEN rt.t > 0 THEN CAST(((20000 * rc.n + rt.t) // (2 * rt.t)) / 100.0 AS DOUBLE) END END AS professional_percent
FROM labels LEFT JOIN lc ON labels.label = lc.label LEFT JOIN rc ON labels.label = rc.label, lt, rt) s
) AS os_personal_vs_work_rows
UNION ALL
SELECT 'organization_size' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT org_size AS Organization_Size, CAST(n AS BIGINT) AS users, CASE WHEN sum(n) OVER () > 0 THEN CAST(((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 100.0 AS DOUBLE) END AS Percentage
FROM (SELECT org_size, count(*) AS n FROM responses WHERE (org_size IS NOT NULL AND org_size <> 'NA') AND (TRUE) GROUP BY org_size) t
) AS organization_size_rows
UNION ALL
SELECT 'employment_by_country' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT country, employment AS employment, CAST(n AS BIGINT) AS Respondent_Count, CASE WHEN sum(n) OVER (PARTITION BY country) > 0 THEN CAST(((20000 * n + sum(n) OVER (PARTITION BY country)) // (2 * sum(n) OVER (PARTITION BY country))) / 100.0 AS DOUBLE) END AS Percentage
FROM (SELECT country, employment, count(*) AS n FROM responses WHERE (employment IS NOT NULL AND employment <> 'NA') AND ((country IS NOT NULL AND country <> 'NA')) GROUP BY country, employment) t
) AS employment_by_country_rows
