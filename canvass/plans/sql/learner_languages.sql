SELECT label AS method, CAST(count(*) AS BIGINT) AS user_count
FROM (SELECT unnest(list_transform(string_split(regexp_replace(language_have_worked_with, ';$', ''), ';'), lambda x: trim(x))) AS label FROM responses WHERE (language_have_worked_with IS NOT NULL AND language_have_worked_with <> 'NA') AND ((contains(lower(main_branch), 'student') OR contains(lower(main_branch), 'learning to code')))) t GROUP BY label
