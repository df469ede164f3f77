WITH s AS (SELECT 'Language' AS family, CASE WHEN (language_have_worked_with IS NOT NULL AND language_have_worked_with <> 'NA') THEN list_distinct(list_transform(string_split(regexp_replace(language_have_worked_with, ';$', ''), ';'), lambda x: trim(x))) ELSE [] END AS H, CASE WHEN (language_want_to_work_with IS NOT NULL AND language_want_to_work_with <> 'NA') THEN list_distinct(list_transform(string_split(regexp_replace(language_want_to_work_with, ';$', ''), ';'), lambda x: trim(x))) ELSE [] END AS W, CASE WHEN (language_admired IS NOT NULL AND language_admired <> 'NA') THEN list_distinct(list_transform(string_split(regexp_replace(language_admired, ';$', ''), ';'), lambda x: trim(x))) ELSE [] END AS A FROM responses UNION ALL SELECT 'Database' AS family, CASE WHEN (database_have_worked_with IS NOT NULL AND database_have_worked_with <> 'NA') THEN list_distinct(list_transform(string_split(regexp_replace(database_have_worked_with, ';$', ''), ';'), lambda x: trim(x))) ELSE [] END AS H, CASE WHEN (database_want_to_work_with IS NOT NULL AND database_want_to_work_with <> 'NA') THEN list_distinct(list_transform(string_split(regexp_replace(database_want_to_work_with, ';$', ''), ';'), lambda x: trim(x))) ELSE [] END AS W, CASE WHEN (database_admired IS NOT NULL AND database_admired <> 'NA') THEN list_distinct(list_transform(string_split(regexp_replace(database_admired, ';$', ''), ';'), lambda x: trim(x))) ELSE [] END AS A FROM responses UNION ALL SELECT 'Platform' AS family, CASE WHEN (platform_have_worked_with IS NOT NULL AND platform_have_worked_with <> 'NA') THEN list_distinct(list_transform(string_split(regexp_replace(platform_have_worked_with, ';$', ''), ';'), lambda x: trim(x))) ELSE [] END AS H, CASE WHEN (platform_want_to_work_with IS NOT NULL AND platform_want_to_work_with <> 'NA') THEN list_distinct(list_transform(string_split(regexp_replace(platform_want_to_work_with, ';$', ''), ';'), lambda x: trim(x))) ELSE [] END AS W, CASE WHEN (platform_admired IS NOT NULL AND platform_admired <> 'NA') THEN list_distinct(list_transform(string_split(regexp_replace(platform_admired, ';$', ''), ';'), lambda x: trim(x))) ELSE [] END AS A FROM responses UNION ALL SELECT 'Webframe' AS family, CASE WHEN (webframe_have_worked_with IS NOT NULL AND webframe_have_worked_with <> 'NA') THEN list_distinct(list_transform(string_split(regexp_replace(webframe_have_worked_with, ';$', ''), ';'), lambda x: trim(x))) ELSE [] END AS H, CASE WHEN (webframe_want_to_work_with IS NOT NULL AND webframe_want_to_work_with <> 'NA') THEN list_distinct(list_transform(string_split(regexp_replace(webframe_want_to_work_with, ';$', ''), ';'), lambda x: trim(x))) ELSE [] END AS W, CASE WHEN (webframe_admired IS NOT NULL AND webframe_admired <> 'NA') THEN list_distinct(list_transform(string_split(regexp_replace(webframe_admired, ';$', ''), ';'), lambda x: trim(x))) ELSE [] END AS A FROM responses UNION ALL SELECT 'NEWCollabTools' AS family, CASE WHEN (new_collab_tools_have_worked_with IS NOT NULL AND new_collab_tools_have_worked_with <> 'NA') THEN list_distinct(list_transform(string_split(regexp_replace(new_collab_tools_have_worked_with, ';$', ''), ';'), lambda x: trim(x))) ELSE [] END AS H, CASE WHEN (new_collab_tools_want_to_work_with IS NOT NULL AND new_collab_tools_want_to_work_with <> 'NA') THEN list_distinct(list_transform(string_split(regexp_replace(new_collab_tools_want_to_work_with, ';$', ''), ';'), lambda x: trim(x))) ELSE [] END AS W, CASE WHEN (new_collab_tools_admired IS NOT NULL AND new_collab_tools_admired <> 'NA') THEN list_distinct(list_transform(string_split(regexp_replace(new_collab_tools_admired, ';$', ''), ';'), lambda x: trim(x))) ELSE [] END AS A FROM responses UNION ALL SELECT 'AISearchDev' AS family, CASE WHEN (ai_search_dev_have_worked_with IS NOT NULL AND ai_search_dev_have_worked_with <> 'NA') THEN list_distinct(list_transform(string_split(regexp_replace(ai_search_dev_have_worked_with, ';$', ''), ';'), lambda x: trim(x))) ELSE [] END AS H, CASE WHEN (ai_search_dev_want_to_work_with IS NOT NULL AND ai_search_dev_want_to_work_with <> 'NA') THEN list_distinct(list_transform(string_split(regexp_replace(ai_search_dev_want_to_work_with, ';$', ''), ';'), lambda x: trim(x))) ELSE [] END AS W, CASE WHEN (ai_search_dev_admired IS NOT NULL AND ai_search_dev_admired <> 'NA') THEN list_distinct(list_transform(string_split(regexp_replace(ai_search_dev_admired, ';$', ''), ';'), lambda x: trim(x))) ELSE [] END AS A FROM responses),
l AS (SELECT family, H, W, A, unnest(list_distinct(list_concat(H, W, A))) AS label FROM s),
c AS (SELECT family, label,
             count(*) FILTER (WHERE list_contains(H, label)) AS have,
             count(*) FILTER (WHERE list_contains(W, label)) AS want,
             count(*) FILTER (WHERE list_contains(A, label)) AS admired,
             count(*) FILTER (WHERE list_contains(H, label) AND list_contains(W, label)) AS kept
      FROM l GROUP BY family, label),
u AS (SELECT family, label, have, kept,
             sum(have) OVER (PARTITION BY family) AS family_have, sum(kept) OVER (PARTITION BY family) AS family_kept,
             CAST(((20000 * (kept) + (have)) // (2 * (have))) / 100.0 AS DOUBLE) AS retention_percent
      FROM c WHERE have > 0)
SELECT family,
       CAST(row_number() OVER (PARTITION BY family ORDER BY retention_percent DESC, have DESC, label) AS INTEGER) AS rank,
       label, CAST(have AS BIGINT) AS have, CAST(kept AS BIGINT) AS kept, retention_percent,
       CAST(family_have AS BIGINT) AS family_have, CAST(family_kept AS BIGINT) AS family_kept,
       CAST(((20000 * (family_kept) + (family_have)) // (2 * (family_have))) / 100.0 AS DOUBLE) AS family_retention_percent
FROM u
