WITH c AS (SELECT question, row_number() OVER () AS rid, list_transform(string_split(regexp_replace(cell, ';$', ''), ';'), lambda x: trim(x)) AS t FROM (SELECT response_id, question, cell FROM (UNPIVOT (SELECT response_id, employment, coding_activities, learn_code, learn_code_online, tech_doc, dev_type, language_have_worked_with, language_want_to_work_with, language_admired, database_have_worked_with, database_want_to_work_with, database_admired, platform_have_worked_with, platform_want_to_work_with, platform_admired, webframe_have_worked_with, webframe_want_to_work_with, webframe_admired, embedded_have_worked_with, misc_tech_have_worked_with, tools_tech_have_worked_with, new_collab_tools_have_worked_with, new_collab_tools_want_to_work_with, new_collab_tools_admired, ai_search_dev_have_worked_with, ai_search_dev_want_to_work_with, ai_search_dev_admired, op_sys_personal_use, op_sys_professional_use FROM responses) ON employment, coding_activities, learn_code, learn_code_online, tech_doc, dev_type, language_have_worked_with, language_want_to_work_with, language_admired, database_have_worked_with, database_want_to_work_with, database_admired, platform_have_worked_with, platform_want_to_work_with, platform_admired, webframe_have_worked_with, webframe_want_to_work_with, webframe_admired, embedded_have_worked_with, misc_tech_have_worked_with, tools_tech_have_worked_with, new_collab_tools_have_worked_with, new_collab_tools_want_to_work_with, new_collab_tools_admired, ai_search_dev_have_worked_with, ai_search_dev_want_to_work_with, ai_search_dev_admired, op_sys_personal_use, op_sys_professional_use INTO NAME question VALUE cell) u WHERE cell <> 'NA') l),
d AS (SELECT question, count(*) AS d FROM c GROUP BY question),
m AS (SELECT question, label, count(*) AS mentions FROM (SELECT question, unnest(t) AS label FROM c) x GROUP BY question, label),
r AS (SELECT question, label, count(*) AS respondents FROM (SELECT question, unnest(list_distinct(t)) AS label FROM c) x GROUP BY question, label)
SELECT m.question, m.label, CAST(mentions AS BIGINT) AS mentions, CAST(respondents AS BIGINT) AS respondents,
       CASE WHEN d.d > 0 THEN CAST(((20000 * (respondents) + (d.d)) // (2 * (d.d))) / 100.0 AS DOUBLE) END AS percent
FROM m JOIN r ON m.question = r.question AND m.label = r.label JOIN d ON m.question = d.question
