SELECT response_id,
       NULLIF(main_branch, 'NA') AS main_branch,
       NULLIF(age, 'NA') AS age,
       NULLIF(employment, 'NA') AS employment,
       NULLIF(remote_work, 'NA') AS remote_work,
       NULLIF(attention_check, 'NA') AS attention_check,
       NULLIF(coding_activities, 'NA') AS coding_activities,
       NULLIF(ed_level, 'NA') AS ed_level,
       NULLIF(learn_code, 'NA') AS learn_code,
       NULLIF(learn_code_online, 'NA') AS learn_code_online,
       NULLIF(tech_doc, 'NA') AS tech_doc,
       CASE WHEN years_code IS NOT NULL AND years_code <> 'NA' THEN COALESCE(TRY_CAST(NULLIF(regexp_extract(years_code, '^ *\+?([0-9]+)', 1), '') AS BIGINT), 0) END AS years_code,
       CASE WHEN years_code_pro IS NOT NULL AND years_code_pro <> 'NA' THEN COALESCE(TRY_CAST(NULLIF(regexp_extract(years_code_pro, '^ *\+?([0-9]+)', 1), '') AS BIGINT), 0) END AS years_code_pro,
       NULLIF(dev_type, 'NA') AS dev_type,
       NULLIF(org_size, 'NA') AS org_size,
       NULLIF(purchase_influence, 'NA') AS purchase_influence,
       NULLIF(country, 'NA') AS country,
       NULLIF(currency, 'NA') AS currency,
       CASE WHEN comp_total IS NOT NULL AND comp_total <> 'NA' THEN COALESCE(TRY_CAST(NULLIF(regexp_extract(comp_total, '^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE), 0.0) END AS comp_total,
       NULLIF(language_have_worked_with, 'NA') AS language_have_worked_with,
       NULLIF(language_want_to_work_with, 'NA') AS language_want_to_work_with,
       NULLIF(language_admired, 'NA') AS language_admired,
       NULLIF(database_have_worked_with, 'NA') AS database_have_worked_with,
       NULLIF(database_want_to_work_with, 'NA') AS database_want_to_work_with,
       NULLIF(database_admired, 'NA') AS database_admired,
       NULLIF(platform_have_worked_with, 'NA') AS platform_have_worked_with,
       NULLIF(platform_want_to_work_with, 'NA') AS platform_want_to_work_with,
       NULLIF(platform_admired, 'NA') AS platform_admired,
       NULLIF(webframe_have_worked_with, 'NA') AS webframe_have_worked_with,
       NULLIF(webframe_want_to_work_with, 'NA') AS webframe_want_to_work_with,
       NULLIF(webframe_admired, 'NA') AS webframe_admired,
       NULLIF(embedded_have_worked_with, 'NA') AS embedded_have_worked_with,
       NULLIF(misc_tech_have_worked_with, 'NA') AS misc_tech_have_worked_with,
       NULLIF(tools_tech_have_worked_with, 'NA') AS tools_tech_have_worked_with,
       NULLIF(new_collab_tools_have_worked_with, 'NA') AS new_collab_tools_have_worked_with,
       NULLIF(new_collab_tools_want_to_work_with, 'NA') AS new_collab_tools_want_to_work_with,
       NULLIF(new_collab_tools_admired, 'NA') AS new_collab_tools_admired,
       NULLIF(op_sys_personal_use, 'NA') AS op_sys_personal_use,
       NULLIF(op_sys_professional_use, 'NA') AS op_sys_professional_use,
       NULLIF(ai_search_dev_have_worked_with, 'NA') AS ai_search_dev_have_worked_with,
       NULLIF(ai_search_dev_want_to_work_with, 'NA') AS ai_search_dev_want_to_work_with,
       NULLIF(ai_search_dev_admired, 'NA') AS ai_search_dev_admired,
       NULLIF(so_visit_freq, 'NA') AS so_visit_freq,
       NULLIF(so_account, 'NA') AS so_account,
       NULLIF(ai_select, 'NA') AS ai_select,
       NULLIF(ai_sent, 'NA') AS ai_sent,
       NULLIF(ai_threat, 'NA') AS ai_threat,
       CASE WHEN work_exp IS NOT NULL AND work_exp <> 'NA' THEN COALESCE(TRY_CAST(NULLIF(regexp_extract(work_exp, '^ *\+?([0-9]+)', 1), '') AS BIGINT), 0) END AS work_exp,
       NULLIF(industry, 'NA') AS industry,
       NULLIF(survey_length, 'NA') AS survey_length,
       NULLIF(survey_ease, 'NA') AS survey_ease,
       CASE WHEN converted_comp_yearly IS NOT NULL AND converted_comp_yearly <> 'NA' THEN COALESCE(TRY_CAST(NULLIF(regexp_extract(converted_comp_yearly, '^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE), 0.0) END AS converted_comp_yearly,
       CASE WHEN regexp_full_match(trim(job_sat), '[0-9]+') AND TRY_CAST(trim(job_sat) AS BIGINT) BETWEEN 0 AND 10 THEN TRY_CAST(trim(job_sat) AS BIGINT) END AS job_sat,
       submitted_at,
       loaded_at
FROM responses
