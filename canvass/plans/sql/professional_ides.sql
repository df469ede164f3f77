SELECT label AS tools_tech, CAST(count(*) AS BIGINT) AS user_count
FROM (SELECT unnest(list_transform(string_split(regexp_replace(new_collab_tools_have_worked_with, ';$', ''), ';'), lambda x: trim(x))) AS label FROM responses WHERE (new_collab_tools_have_worked_with IS NOT NULL AND new_collab_tools_have_worked_with <> 'NA') AND (contains(lower(main_branch), 'developer by profession'))) t GROUP BY label
ORDER BY user_count DESC, tools_tech ASC LIMIT 3
