WITH c AS (SELECT response_id, main_branch, age, employment, remote_work, attention_check, coding_activities, ed_level, learn_code, learn_code_online, tech_doc, years_code, years_code_pro, dev_type, org_size, purchase_influence, country, currency, comp_total, language_have_worked_with, language_want_to_work_with, language_admired, database_have_worked_with, database_want_to_work_with, database_admired, platform_have_worked_with, platform_want_to_work_with, platform_admired, webframe_have_worked_with, webframe_want_to_work_with, webframe_admired, embedded_have_worked_with, misc_tech_have_worked_with, tools_tech_have_worked_with, new_collab_tools_have_worked_with, new_collab_tools_want_to_work_with, new_collab_tools_admired, op_sys_personal_use, op_sys_professional_use, ai_search_dev_have_worked_with, ai_search_dev_want_to_work_with, ai_search_dev_admired, so_visit_freq, so_account, ai_select, ai_sent, ai_threat, work_exp, industry, survey_length, survey_ease, converted_comp_yearly, job_sat, submitted_at, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY submitted_at DESC, loaded_at DESC, main_branch ASC NULLS FIRST, age ASC NULLS FIRST, employment ASC NULLS FIRST, remote_work ASC NULLS FIRST, attention_check ASC NULLS FIRST, coding_activities ASC NULLS FIRST, ed_level ASC NULLS FIRST, learn_code ASC NULLS FIRST, learn_code_online ASC NULLS FIRST, tech_doc ASC NULLS FIRST, years_code ASC NULLS FIRST, years_code_pro ASC NULLS FIRST, dev_type ASC NULLS FIRST, org_size ASC NULLS FIRST, purchase_influence ASC NULLS FIRST, country ASC NULLS FIRST, currency ASC NULLS FIRST, comp_total ASC NULLS FIRST, language_have_worked_with ASC NULLS FIRST, language_want_to_work_with ASC NULLS FIRST, language_admired ASC NULLS FIRST, database_have_worked_with ASC NULLS FIRST, database_want_to_work_with ASC NULLS FIRST, database_admired ASC NULLS FIRST, platform_have_worked_with ASC NULLS FIRST, platform_want_to_work_with ASC NULLS FIRST, platform_admired ASC NULLS FIRST, webframe_have_worked_with ASC NULLS FIRST, webframe_want_to_work_with ASC NULLS FIRST, webframe_admired ASC NULLS FIRST, embedded_have_worked_with ASC NULLS FIRST, misc_tech_have_worked_with ASC NULLS FIRST, tools_tech_have_worked_with ASC NULLS FIRST, new_collab_tools_have_worked_with ASC NULLS FIRST, new_collab_tools_want_to_work_with ASC NULLS FIRST, new_collab_tools_admired ASC NULLS FIRST, op_sys_personal_use ASC NULLS FIRST, op_sys_professional_use ASC NULLS FIRST, ai_search_dev_have_worked_with ASC NULLS FIRST, ai_search_dev_want_to_work_with ASC NULLS FIRST, ai_search_dev_admired ASC NULLS FIRST, so_visit_freq ASC NULLS FIRST, so_account ASC NULLS FIRST, ai_select ASC NULLS FIRST, ai_sent ASC NULLS FIRST, ai_threat ASC NULLS FIRST, work_exp ASC NULLS FIRST, industry ASC NULLS FIRST, survey_length ASC NULLS FIRST, survey_ease ASC NULLS FIRST, converted_comp_yearly ASC NULLS FIRST, job_sat ASC NULLS FIRST) AS rk
  FROM responses WHERE response_id IS NOT NULL) t
WHERE rk = 1),
p AS (SELECT country, TRY_CAST(NULLIF(regexp_extract(converted_comp_yearly, '^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE) AS usd
      FROM c WHERE country <> 'NA' AND converted_comp_yearly <> 'NA'),
q AS (SELECT country, usd, row_number() OVER (PARTITION BY country ORDER BY usd) AS place, count(*) OVER (PARTITION BY country) AS n
      FROM p WHERE usd > 0 AND isfinite(usd)),
-- Chance of exactly i heads in n tosses, added up to the bound's place k.
t AS (SELECT n, i, sum(exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) - n * ln(2))) OVER (PARTITION BY n ORDER BY i) AS fewer
      FROM (SELECT n, unnest(range(n)) AS i FROM (SELECT DISTINCT n FROM q)) s),
k AS (SELECT n, count(*) FILTER (WHERE fewer <= 0.025) AS k FROM t GROUP BY n),
m AS (SELECT country, n AS respondents, median(usd) AS median_usd, max(usd) FILTER (WHERE place = k) AS low_usd,
             max(usd) FILTER (WHERE place = n + 1 - k AND k > 0) AS high_usd
      FROM q JOIN k USING (n) GROUP BY country, n)
SELECT country, respondents, median_usd, low_usd, high_usd,
       CASE WHEN low_usd IS NOT NULL THEN 1 + (SELECT count(*) FROM m o WHERE o.low_usd > m.high_usd) END AS best_rank,
       CASE WHEN low_usd IS NOT NULL THEN (SELECT count(*) FROM m o WHERE o.high_usd >= m.low_usd) END AS worst_rank
FROM m
