SELECT response_id, main_branch, age, employment, remote_work, attention_check, coding_activities, ed_level, learn_code, learn_code_online, tech_doc, years_code, years_code_pro, dev_type, org_size, purchase_influence, country, currency, comp_total, language_have_worked_with, language_want_to_work_with, language_admired, database_have_worked_with, database_want_to_work_with, database_admired, platform_have_worked_with, platform_want_to_work_with, platform_admired, webframe_have_worked_with, webframe_want_to_work_with, webframe_admired, embedded_have_worked_with, misc_tech_have_worked_with, tools_tech_have_worked_with, new_collab_tools_have_worked_with, new_collab_tools_want_to_work_with, new_collab_tools_admired, op_sys_personal_use, op_sys_professional_use, ai_search_dev_have_worked_with, ai_search_dev_want_to_work_with, ai_search_dev_admired, so_visit_freq, so_account, ai_select, ai_sent, ai_threat, work_exp, industry, survey_length, survey_ease, converted_comp_yearly, job_sat FROM responses
