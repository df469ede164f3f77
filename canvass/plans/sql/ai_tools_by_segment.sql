SELECT tool AS AI_Tool, user_type AS User_Type, CAST(count(*) AS BIGINT) AS Count
FROM (SELECT CASE WHEN contains(lower(main_branch), 'developer by profession') THEN 'Professional' ELSE 'Learners' END AS user_type,
             unnest(list_transform(string_split(regexp_replace(ai_search_dev_admired, ';$', ''), ';'), lambda x: trim(x))) AS tool
      FROM responses WHERE (ai_search_dev_admired IS NOT NULL AND ai_search_dev_admired <> 'NA')) t
GROUP BY tool, user_type
