WITH r AS (SELECT list_transform(string_split(regexp_replace(dev_type, ';$', ''), ';'), lambda x: trim(x)) AS roles, list_transform(string_split(regexp_replace(employment, ';$', ''), ';'), lambda x: trim(x)) AS emps
           FROM responses WHERE dev_type IS NOT NULL AND employment IS NOT NULL),
p AS (SELECT role, unnest(emps) AS emp FROM (SELECT unnest(roles) AS role, emps FROM r) x),
c AS (SELECT role, emp, count(*) AS n FROM p GROUP BY role, emp)
SELECT role AS DevRole, emp AS EmploymentType, CAST(n AS BIGINT) AS Count,
       CASE WHEN sum(n) OVER (PARTITION BY role) > 0 THEN CAST(((20000 * n + sum(n) OVER (PARTITION BY role)) // (2 * sum(n) OVER (PARTITION BY role))) / 100.0 AS DOUBLE) END AS Percentage_Per_Role FROM c
