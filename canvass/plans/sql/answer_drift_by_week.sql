WITH w AS (SELECT CAST(date_trunc('week', CAST(timezone('UTC', submitted_at) AS DATE)) AS DATE) AS week_start, employment, coding_activities, learn_code, learn_code_online, tech_doc, dev_type, language_have_worked_with, language_want_to_work_with, language_admired, database_have_worked_with, database_want_to_work_with, database_admired, platform_have_worked_with, platform_want_to_work_with, platform_admired, webframe_have_worked_with, webframe_want_to_work_with, webframe_admired, embedded_have_worked_with, misc_tech_have_worked_with, tools_tech_have_worked_with, new_collab_tools_have_worked_with, new_collab_tools_want_to_work_with, new_collab_tools_admired, ai_search_dev_have_worked_with, ai_search_dev_want_to_work_with, ai_search_dev_admired, op_sys_personal_use, op_sys_professional_use FROM responses),
c AS (SELECT question, week_start, row_number() OVER () AS rid,
             list_transform(string_split(regexp_replace(cell, ';$', ''), ';'), lambda x: trim(x)) AS t
      FROM (UNPIVOT w ON employment, coding_activities, learn_code, learn_code_online, tech_doc, dev_type, language_have_worked_with, language_want_to_work_with, language_admired, database_have_worked_with, database_want_to_work_with, database_admired, platform_have_worked_with, platform_want_to_work_with, platform_admired, webframe_have_worked_with, webframe_want_to_work_with, webframe_admired, embedded_have_worked_with, misc_tech_have_worked_with, tools_tech_have_worked_with, new_collab_tools_have_worked_with, new_collab_tools_want_to_work_with, new_collab_tools_admired, ai_search_dev_have_worked_with, ai_search_dev_want_to_work_with, ai_search_dev_admired, op_sys_personal_use, op_sys_professional_use INTO NAME question VALUE cell) u WHERE cell <> 'NA'),
d AS (SELECT question, week_start, count(*) AS d FROM c GROUP BY question, week_start),
r AS (SELECT question, week_start, label, count(*) AS respondents
      FROM (SELECT question, week_start, unnest(list_distinct(t)) AS label FROM c) x GROUP BY question, week_start, label)
SELECT r.question, r.week_start, r.label, CAST(respondents AS BIGINT) AS respondents, CAST(d.d AS BIGINT) AS rows,
       CASE WHEN d.d > 0 THEN CAST(((20000 * (respondents) + (d.d)) // (2 * (d.d))) / 100.0 AS DOUBLE) END AS percent
FROM r JOIN d ON r.question = d.question AND r.week_start = d.week_start
