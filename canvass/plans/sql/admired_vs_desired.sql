SELECT label AS Technology, admired_percent AS Admired_Percent, desired_percent AS Desired_Percent
FROM (WITH l AS (SELECT unnest(list_transform(string_split(regexp_replace(webframe_admired, ';$', ''), ';'), lambda x: trim(x))) AS label FROM responses WHERE (webframe_admired IS NOT NULL AND webframe_admired <> 'NA') AND (TRUE)), r AS (SELECT unnest(list_transform(string_split(regexp_replace(webframe_want_to_work_with, ';$', ''), ';'), lambda x: trim(x))) AS label FROM responses WHERE (webframe_want_to_work_with IS NOT NULL AND webframe_want_to_work_with <> 'NA') AND (TRUE)),
lc AS (SELECT label, count(*) AS n FROM l GROUP BY label),
rc AS (SELECT label, count(*) AS n FROM r GROUP BY label),
lt AS (SELECT count(*) AS t FROM l), rt AS (SELECT count(*) AS t FROM r),
labels AS (SELECT label FROM lc UNION SELECT label FROM rc)
SELECT labels.label AS label,
       CAST(coalesce(lc.n, 0) AS BIGINT) AS admired_count,
       CASE WHEN coalesce(lc.n, 0) = 0 THEN 0.0 ELSE CASE WHEN lt.t > 0 THEN CAST(((20000 * lc.n + lt.t) // (2 * lt.t)) / 100.0 AS DOUBLE) END END AS admired_percent,
       CAST(coalesce(rc.n, 0) AS BIGINT) AS desired_count,
       CASE WHEN coalesce(rc.n, 0) = 0 THEN 0.0 ELSE CASE WHEN rt.t > 0 THEN CAST(((20000 * rc.n + rt.t) // (2 * rt.t)) / 100.0 AS DOUBLE) END END AS desired_percent
FROM labels LEFT JOIN lc ON labels.label = lc.label LEFT JOIN rc ON labels.label = rc.label, lt, rt) s
ORDER BY Desired_Percent DESC, Admired_Percent DESC, Technology ASC LIMIT 10
