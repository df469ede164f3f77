SELECT 'main_branch' AS "column", CAST(count(*) FILTER (WHERE main_branch IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE main_branch = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (main_branch IS NOT NULL AND main_branch <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (main_branch IS NOT NULL AND main_branch <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'age' AS "column", CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE age = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (age IS NOT NULL AND age <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (age IS NOT NULL AND age <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'employment' AS "column", CAST(count(*) FILTER (WHERE employment IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE employment = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (employment IS NOT NULL AND employment <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (employment IS NOT NULL AND employment <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'remote_work' AS "column", CAST(count(*) FILTER (WHERE remote_work IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE remote_work = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (remote_work IS NOT NULL AND remote_work <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (remote_work IS NOT NULL AND remote_work <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'attention_check' AS "column", CAST(count(*) FILTER (WHERE attention_check IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE attention_check = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (attention_check IS NOT NULL AND attention_check <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (attention_check IS NOT NULL AND attention_check <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'coding_activities' AS "column", CAST(count(*) FILTER (WHERE coding_activities IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE coding_activities = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (coding_activities IS NOT NULL AND coding_activities <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (coding_activities IS NOT NULL AND coding_activities <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'ed_level' AS "column", CAST(count(*) FILTER (WHERE ed_level IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE ed_level = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (ed_level IS NOT NULL AND ed_level <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (ed_level IS NOT NULL AND ed_level <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'learn_code' AS "column", CAST(count(*) FILTER (WHERE learn_code IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE learn_code = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (learn_code IS NOT NULL AND learn_code <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (learn_code IS NOT NULL AND learn_code <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'learn_code_online' AS "column", CAST(count(*) FILTER (WHERE learn_code_online IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE learn_code_online = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (learn_code_online IS NOT NULL AND learn_code_online <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (learn_code_online IS NOT NULL AND learn_code_online <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'tech_doc' AS "column", CAST(count(*) FILTER (WHERE tech_doc IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE tech_doc = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (tech_doc IS NOT NULL AND tech_doc <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (tech_doc IS NOT NULL AND tech_doc <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'years_code' AS "column", CAST(count(*) FILTER (WHERE years_code IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE years_code = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (years_code IS NOT NULL AND years_code <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (years_code IS NOT NULL AND years_code <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'years_code_pro' AS "column", CAST(count(*) FILTER (WHERE years_code_pro IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE years_code_pro = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (years_code_pro IS NOT NULL AND years_code_pro <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (years_code_pro IS NOT NULL AND years_code_pro <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'dev_type' AS "column", CAST(count(*) FILTER (WHERE dev_type IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE dev_type = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (dev_type IS NOT NULL AND dev_type <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (dev_type IS NOT NULL AND dev_type <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'org_size' AS "column", CAST(count(*) FILTER (WHERE org_size IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE org_size = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (org_size IS NOT NULL AND org_size <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (org_size IS NOT NULL AND org_size <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'purchase_influence' AS "column", CAST(count(*) FILTER (WHERE purchase_influence IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE purchase_influence = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (purchase_influence IS NOT NULL AND purchase_influence <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (purchase_influence IS NOT NULL AND purchase_influence <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'country' AS "column", CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE country = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (country IS NOT NULL AND country <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (country IS NOT NULL AND country <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'currency' AS "column", CAST(count(*) FILTER (WHERE currency IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE currency = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (currency IS NOT NULL AND currency <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (currency IS NOT NULL AND currency <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'comp_total' AS "column", CAST(count(*) FILTER (WHERE comp_total IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE comp_total = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (comp_total IS NOT NULL AND comp_total <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (comp_total IS NOT NULL AND comp_total <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'language_have_worked_with' AS "column", CAST(count(*) FILTER (WHERE language_have_worked_with IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE language_have_worked_with = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (language_have_worked_with IS NOT NULL AND language_have_worked_with <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (language_have_worked_with IS NOT NULL AND language_have_worked_with <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'language_want_to_work_with' AS "column", CAST(count(*) FILTER (WHERE language_want_to_work_with IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE language_want_to_work_with = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (language_want_to_work_with IS NOT NULL AND language_want_to_work_with <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (language_want_to_work_with IS NOT NULL AND language_want_to_work_with <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'language_admired' AS "column", CAST(count(*) FILTER (WHERE language_admired IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE language_admired = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (language_admired IS NOT NULL AND language_admired <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (language_admired IS NOT NULL AND language_admired <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'database_have_worked_with' AS "column", CAST(count(*) FILTER (WHERE database_have_worked_with IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE database_have_worked_with = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (database_have_worked_with IS NOT NULL AND database_have_worked_with <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (database_have_worked_with IS NOT NULL AND database_have_worked_with <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'database_want_to_work_with' AS "column", CAST(count(*) FILTER (WHERE database_want_to_work_with IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE database_want_to_work_with = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (database_want_to_work_with IS NOT NULL AND database_want_to_work_with <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (database_want_to_work_with IS NOT NULL AND database_want_to_work_with <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'database_admired' AS "column", CAST(count(*) FILTER (WHERE database_admired IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE database_admired = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (database_admired IS NOT NULL AND database_admired <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (database_admired IS NOT NULL AND database_admired <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'platform_have_worked_with' AS "column", CAST(count(*) FILTER (WHERE platform_have_worked_with IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE platform_have_worked_with = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (platform_have_worked_with IS NOT NULL AND platform_have_worked_with <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (platform_have_worked_with IS NOT NULL AND platform_have_worked_with <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'platform_want_to_work_with' AS "column", CAST(count(*) FILTER (WHERE platform_want_to_work_with IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE platform_want_to_work_with = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (platform_want_to_work_with IS NOT NULL AND platform_want_to_work_with <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (platform_want_to_work_with IS NOT NULL AND platform_want_to_work_with <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'platform_admired' AS "column", CAST(count(*) FILTER (WHERE platform_admired IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE platform_admired = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (platform_admired IS NOT NULL AND platform_admired <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (platform_admired IS NOT NULL AND platform_admired <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'webframe_have_worked_with' AS "column", CAST(count(*) FILTER (WHERE webframe_have_worked_with IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE webframe_have_worked_with = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (webframe_have_worked_with IS NOT NULL AND webframe_have_worked_with <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (webframe_have_worked_with IS NOT NULL AND webframe_have_worked_with <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'webframe_want_to_work_with' AS "column", CAST(count(*) FILTER (WHERE webframe_want_to_work_with IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE webframe_want_to_work_with = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (webframe_want_to_work_with IS NOT NULL AND webframe_want_to_work_with <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (webframe_want_to_work_with IS NOT NULL AND webframe_want_to_work_with <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'webframe_admired' AS "column", CAST(count(*) FILTER (WHERE webframe_admired IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE webframe_admired = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (webframe_admired IS NOT NULL AND webframe_admired <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (webframe_admired IS NOT NULL AND webframe_admired <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'embedded_have_worked_with' AS "column", CAST(count(*) FILTER (WHERE embedded_have_worked_with IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE embedded_have_worked_with = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (embedded_have_worked_with IS NOT NULL AND embedded_have_worked_with <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (embedded_have_worked_with IS NOT NULL AND embedded_have_worked_with <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'misc_tech_have_worked_with' AS "column", CAST(count(*) FILTER (WHERE misc_tech_have_worked_with IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE misc_tech_have_worked_with = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (misc_tech_have_worked_with IS NOT NULL AND misc_tech_have_worked_with <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (misc_tech_have_worked_with IS NOT NULL AND misc_tech_have_worked_with <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'tools_tech_have_worked_with' AS "column", CAST(count(*) FILTER (WHERE tools_tech_have_worked_with IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE tools_tech_have_worked_with = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (tools_tech_have_worked_with IS NOT NULL AND tools_tech_have_worked_with <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (tools_tech_have_worked_with IS NOT NULL AND tools_tech_have_worked_with <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'new_collab_tools_have_worked_with' AS "column", CAST(count(*) FILTER (WHERE new_collab_tools_have_worked_with IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE new_collab_tools_have_worked_with = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (new_collab_tools_have_worked_with IS NOT NULL AND new_collab_tools_have_worked_with <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (new_collab_tools_have_worked_with IS NOT NULL AND new_collab_tools_have_worked_with <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'new_collab_tools_want_to_work_with' AS "column", CAST(count(*) FILTER (WHERE new_collab_tools_want_to_work_with IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE new_collab_tools_want_to_work_with = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (new_collab_tools_want_to_work_with IS NOT NULL AND new_collab_tools_want_to_work_with <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (new_collab_tools_want_to_work_with IS NOT NULL AND new_collab_tools_want_to_work_with <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'new_collab_tools_admired' AS "column", CAST(count(*) FILTER (WHERE new_collab_tools_admired IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE new_collab_tools_admired = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (new_collab_tools_admired IS NOT NULL AND new_collab_tools_admired <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (new_collab_tools_admired IS NOT NULL AND new_collab_tools_admired <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'op_sys_personal_use' AS "column", CAST(count(*) FILTER (WHERE op_sys_personal_use IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE op_sys_personal_use = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (op_sys_personal_use IS NOT NULL AND op_sys_personal_use <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (op_sys_personal_use IS NOT NULL AND op_sys_personal_use <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'op_sys_professional_use' AS "column", CAST(count(*) FILTER (WHERE op_sys_professional_use IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE op_sys_professional_use = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (op_sys_professional_use IS NOT NULL AND op_sys_professional_use <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (op_sys_professional_use IS NOT NULL AND op_sys_professional_use <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'ai_search_dev_have_worked_with' AS "column", CAST(count(*) FILTER (WHERE ai_search_dev_have_worked_with IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE ai_search_dev_have_worked_with = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (ai_search_dev_have_worked_with IS NOT NULL AND ai_search_dev_have_worked_with <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (ai_search_dev_have_worked_with IS NOT NULL AND ai_search_dev_have_worked_with <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'ai_search_dev_want_to_work_with' AS "column", CAST(count(*) FILTER (WHERE ai_search_dev_want_to_work_with IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE ai_search_dev_want_to_work_with = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (ai_search_dev_want_to_work_with IS NOT NULL AND ai_search_dev_want_to_work_with <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (ai_search_dev_want_to_work_with IS NOT NULL AND ai_search_dev_want_to_work_with <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'ai_search_dev_admired' AS "column", CAST(count(*) FILTER (WHERE ai_search_dev_admired IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE ai_search_dev_admired = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (ai_search_dev_admired IS NOT NULL AND ai_search_dev_admired <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (ai_search_dev_admired IS NOT NULL AND ai_search_dev_admired <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'so_visit_freq' AS "column", CAST(count(*) FILTER (WHERE so_visit_freq IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE so_visit_freq = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (so_visit_freq IS NOT NULL AND so_visit_freq <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (so_visit_freq IS NOT NULL AND so_visit_freq <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'so_account' AS "column", CAST(count(*) FILTER (WHERE so_account IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE so_account = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (so_account IS NOT NULL AND so_account <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (so_account IS NOT NULL AND so_account <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'ai_select' AS "column", CAST(count(*) FILTER (WHERE ai_select IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE ai_select = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (ai_select IS NOT NULL AND ai_select <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (ai_select IS NOT NULL AND ai_select <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'ai_sent' AS "column", CAST(count(*) FILTER (WHERE ai_sent IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE ai_sent = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (ai_sent IS NOT NULL AND ai_sent <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (ai_sent IS NOT NULL AND ai_sent <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'ai_threat' AS "column", CAST(count(*) FILTER (WHERE ai_threat IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE ai_threat = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (ai_threat IS NOT NULL AND ai_threat <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (ai_threat IS NOT NULL AND ai_threat <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'work_exp' AS "column", CAST(count(*) FILTER (WHERE work_exp IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE work_exp = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (work_exp IS NOT NULL AND work_exp <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (work_exp IS NOT NULL AND work_exp <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'industry' AS "column", CAST(count(*) FILTER (WHERE industry IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE industry = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (industry IS NOT NULL AND industry <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (industry IS NOT NULL AND industry <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'survey_length' AS "column", CAST(count(*) FILTER (WHERE survey_length IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE survey_length = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (survey_length IS NOT NULL AND survey_length <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (survey_length IS NOT NULL AND survey_length <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'survey_ease' AS "column", CAST(count(*) FILTER (WHERE survey_ease IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE survey_ease = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (survey_ease IS NOT NULL AND survey_ease <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (survey_ease IS NOT NULL AND survey_ease <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'converted_comp_yearly' AS "column", CAST(count(*) FILTER (WHERE converted_comp_yearly IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE converted_comp_yearly = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (converted_comp_yearly IS NOT NULL AND converted_comp_yearly <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (converted_comp_yearly IS NOT NULL AND converted_comp_yearly <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses UNION ALL
SELECT 'job_sat' AS "column", CAST(count(*) FILTER (WHERE job_sat IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE job_sat = 'NA') AS BIGINT) AS na_count, CAST(count(*) FILTER (WHERE (job_sat IS NOT NULL AND job_sat <> 'NA')) AS BIGINT) AS answered_count, CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE (job_sat IS NOT NULL AND job_sat <> 'NA'))) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS answered_percent FROM responses
