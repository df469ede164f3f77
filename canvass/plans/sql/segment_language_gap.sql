WITH s AS (SELECT CASE WHEN contains(lower(main_branch), 'developer by profession') THEN 'P' WHEN (contains(lower(main_branch), 'student') OR contains(lower(main_branch), 'learning to code')) THEN 'L' END AS seg, language_have_worked_with AS c FROM responses),
a AS (SELECT seg, list_distinct(list_transform(string_split(regexp_replace(c, ';$', ''), ';'), lambda x: trim(x))) AS t FROM s WHERE seg IS NOT NULL AND (c IS NOT NULL AND c <> 'NA')),
d AS (SELECT count(*) FILTER (WHERE seg = 'P') AS dp, count(*) FILTER (WHERE seg = 'L') AS dl FROM a),
u AS (SELECT label, count(*) FILTER (WHERE seg = 'P') AS pu, count(*) FILTER (WHERE seg = 'L') AS lu
      FROM (SELECT seg, unnest(t) AS label FROM a) x GROUP BY label),
o AS (SELECT label, pu, lu, CASE WHEN dp > 0 THEN CAST(((20000 * (pu) + (dp)) // (2 * (dp))) / 100.0 AS DOUBLE) END AS pp, CASE WHEN dl > 0 THEN CAST(((20000 * (lu) + (dl)) // (2 * (dl))) / 100.0 AS DOUBLE) END AS lp FROM u, d)
SELECT label, CAST(pu AS BIGINT) AS professional_users, CAST(lu AS BIGINT) AS learner_users,
       pp AS professional_percent, lp AS learner_percent, round(pp - lp, 2) AS gap FROM o
