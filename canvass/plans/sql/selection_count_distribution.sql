WITH s AS (SELECT question, len(list_filter(list_distinct(list_transform(string_split(regexp_replace(cell, ';$', ''), ';'), lambda x: trim(x))), lambda x: x <> '')) AS selections FROM (SELECT response_id, question, cell FROM (UNPIVOT (SELECT response_id, employment, coding_activities, learn_code, learn_code_online, tech_doc, dev_type, language_have_worked_with, language_want_to_work_with, language_admired, database_have_worked_with, database_want_to_work_with, database_admired, platform_have_worked_with, platform_want_to_work_with, platform_admired, webframe_have_worked_with, webframe_want_to_work_with, webframe_admired, embedded_have_worked_with, misc_tech_have_worked_with, tools_tech_have_worked_with, new_collab_tools_have_worked_with, new_collab_tools_want_to_work_with, new_collab_tools_admired, ai_search_dev_have_worked_with, ai_search_dev_want_to_work_with, ai_search_dev_admired, op_sys_personal_use, op_sys_professional_use FROM responses) ON employment, coding_activities, learn_code, learn_code_online, tech_doc, dev_type, language_have_worked_with, language_want_to_work_with, language_admired, database_have_worked_with, database_want_to_work_with, database_admired, platform_have_worked_with, platform_want_to_work_with, platform_admired, webframe_have_worked_with, webframe_want_to_work_with, webframe_admired, embedded_have_worked_with, misc_tech_have_worked_with, tools_tech_have_worked_with, new_collab_tools_have_worked_with, new_collab_tools_want_to_work_with, new_collab_tools_admired, ai_search_dev_have_worked_with, ai_search_dev_want_to_work_with, ai_search_dev_admired, op_sys_personal_use, op_sys_professional_use INTO NAME question VALUE cell) u WHERE cell <> 'NA') l),
c AS (SELECT question, selections, count(*) AS n FROM s GROUP BY question, selections)
SELECT question, CAST(selections AS INTEGER) AS selections, CAST(n AS BIGINT) AS respondents,
       CASE WHEN sum(n) OVER (PARTITION BY question) > 0 THEN CAST(((20000 * (n) + (sum(n) OVER (PARTITION BY question))) // (2 * (sum(n) OVER (PARTITION BY question)))) / 100.0 AS DOUBLE) END AS percent FROM c
