WITH e AS (SELECT coalesce(greatest(CASE WHEN (main_branch IS NOT NULL AND main_branch <> 'NA') THEN 1 END, CASE WHEN (age IS NOT NULL AND age <> 'NA') THEN 2 END, CASE WHEN (employment IS NOT NULL AND employment <> 'NA') THEN 3 END, CASE WHEN (remote_work IS NOT NULL AND remote_work <> 'NA') THEN 4 END, CASE WHEN (attention_check IS NOT NULL AND attention_check <> 'NA') THEN 5 END, CASE WHEN (coding_activities IS NOT NULL AND coding_activities <> 'NA') THEN 6 END, CASE WHEN (ed_level IS NOT NULL AND ed_level <> 'NA') THEN 7 END, CASE WHEN (learn_code IS NOT NULL AND learn_code <> 'NA') THEN 8 END, CASE WHEN (learn_code_online IS NOT NULL AND learn_code_online <> 'NA') THEN 9 END, CASE WHEN (tech_doc IS NOT NULL AND tech_doc <> 'NA') THEN 10 END, CASE WHEN (years_code IS NOT NULL AND years_code <> 'NA') THEN 11 END, CASE WHEN (years_code_pro IS NOT NULL AND years_code_pro <> 'NA') THEN 12 END, CASE WHEN (dev_type IS NOT NULL AND dev_type <> 'NA') THEN 13 END, CASE WHEN (org_size IS NOT NULL AND org_size <> 'NA') THEN 14 END, CASE WHEN (purchase_influence IS NOT NULL AND purchase_influence <> 'NA') THEN 15 END, CASE WHEN (country IS NOT NULL AND country <> 'NA') THEN 16 END, CASE WHEN (currency IS NOT NULL AND currency <> 'NA') THEN 17 END, CASE WHEN (comp_total IS NOT NULL AND comp_total <> 'NA') THEN 18 END, CASE WHEN (language_have_worked_with IS NOT NULL AND language_have_worked_with <> 'NA') THEN 19 END, CASE WHEN (language_want_to_work_with IS NOT NULL AND language_want_to_work_with <> 'NA') THEN 20 END, CASE WHEN (language_admired IS NOT NULL AND language_admired <> 'NA') THEN 21 END, CASE WHEN (database_have_worked_with IS NOT NULL AND database_have_worked_with <> 'NA') THEN 22 END, CASE WHEN (database_want_to_work_with IS NOT NULL AND database_want_to_work_with <> 'NA') THEN 23 END, CASE WHEN (database_admired IS NOT NULL AND database_admired <> 'NA') THEN 24 END, CASE WHEN (platform_have_worked_with IS NOT NULL AND platform_have_worked_with <> 'NA') THEN 25 END, CASE WHEN (platform_want_to_work_with IS NOT NULL AND platform_want_to_work_with <> 'NA') THEN 26 END, CASE WHEN (platform_admired IS NOT NULL AND platform_admired <> 'NA') THEN 27 END, CASE WHEN (webframe_have_worked_with IS NOT NULL AND webframe_have_worked_with <> 'NA') THEN 28 END, CASE WHEN (webframe_want_to_work_with IS NOT NULL AND webframe_want_to_work_with <> 'NA') THEN 29 END, CASE WHEN (webframe_admired IS NOT NULL AND webframe_admired <> 'NA') THEN 30 END, CASE WHEN (embedded_have_worked_with IS NOT NULL AND embedded_have_worked_with <> 'NA') THEN 31 END, CASE WHEN (misc_tech_have_worked_with IS NOT NULL AND misc_tech_have_worked_with <> 'NA') THEN 32 END, CASE WHEN (tools_tech_have_worked_with IS NOT NULL AND tools_tech_have_worked_with <> 'NA') THEN 33 END, CASE WHEN (new_collab_tools_have_worked_with IS NOT NULL AND new_collab_tools_have_worked_with <> 'NA') THEN 34 END, CASE WHEN (new_collab_tools_want_to_work_with IS NOT NULL AND new_collab_tools_want_to_work_with <> 'NA') THEN 35 END, CASE WHEN (new_collab_tools_admired IS NOT NULL AND new_collab_tools_admired <> 'NA') THEN 36 END, CASE WHEN (op_sys_personal_use IS NOT NULL AND op_sys_personal_use <> 'NA') THEN 37 END, CASE WHEN (op_sys_professional_use IS NOT NULL AND op_sys_professional_use <> 'NA') THEN 38 END, CASE WHEN (ai_search_dev_have_worked_with IS NOT NULL AND ai_search_dev_have_worked_with <> 'NA') THEN 39 END, CASE WHEN (ai_search_dev_want_to_work_with IS NOT NULL AND ai_search_dev_want_to_work_with <> 'NA') THEN 40 END, CASE WHEN (ai_search_dev_admired IS NOT NULL AND ai_search_dev_admired <> 'NA') THEN 41 END, CASE WHEN (so_visit_freq IS NOT NULL AND so_visit_freq <> 'NA') THEN 42 END, CASE WHEN (so_account IS NOT NULL AND so_account <> 'NA') THEN 43 END, CASE WHEN (ai_select IS NOT NULL AND ai_select <> 'NA') THEN 44 END, CASE WHEN (ai_sent IS NOT NULL AND ai_sent <> 'NA') THEN 45 END, CASE WHEN (ai_threat IS NOT NULL AND ai_threat <> 'NA') THEN 46 END, CASE WHEN (work_exp IS NOT NULL AND work_exp <> 'NA') THEN 47 END, CASE WHEN (industry IS NOT NULL AND industry <> 'NA') THEN 48 END, CASE WHEN (survey_length IS NOT NULL AND survey_length <> 'NA') THEN 49 END, CASE WHEN (survey_ease IS NOT NULL AND survey_ease <> 'NA') THEN 50 END, CASE WHEN (converted_comp_yearly IS NOT NULL AND converted_comp_yearly <> 'NA') THEN 51 END, CASE WHEN (job_sat IS NOT NULL AND job_sat <> 'NA') THEN 52 END), 0) AS position FROM responses),
c AS (SELECT position, count(*) AS n FROM e GROUP BY position)
SELECT ['(none)', 'main_branch', 'age', 'employment', 'remote_work', 'attention_check', 'coding_activities', 'ed_level', 'learn_code', 'learn_code_online', 'tech_doc', 'years_code', 'years_code_pro', 'dev_type', 'org_size', 'purchase_influence', 'country', 'currency', 'comp_total', 'language_have_worked_with', 'language_want_to_work_with', 'language_admired', 'database_have_worked_with', 'database_want_to_work_with', 'database_admired', 'platform_have_worked_with', 'platform_want_to_work_with', 'platform_admired', 'webframe_have_worked_with', 'webframe_want_to_work_with', 'webframe_admired', 'embedded_have_worked_with', 'misc_tech_have_worked_with', 'tools_tech_have_worked_with', 'new_collab_tools_have_worked_with', 'new_collab_tools_want_to_work_with', 'new_collab_tools_admired', 'op_sys_personal_use', 'op_sys_professional_use', 'ai_search_dev_have_worked_with', 'ai_search_dev_want_to_work_with', 'ai_search_dev_admired', 'so_visit_freq', 'so_account', 'ai_select', 'ai_sent', 'ai_threat', 'work_exp', 'industry', 'survey_length', 'survey_ease', 'converted_comp_yearly', 'job_sat'][position + 1] AS "column", CAST(position AS INTEGER) AS position, CAST(n AS BIGINT) AS rows,
       CASE WHEN sum(n) OVER () > 0 THEN CAST(((20000 * (n) + (sum(n) OVER ())) // (2 * (sum(n) OVER ()))) / 100.0 AS DOUBLE) END AS rows_percent FROM c
