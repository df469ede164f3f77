WITH t AS (
  SELECT country, unnest(list_transform(string_split(regexp_replace(dev_type, ';$', ''), ';'), lambda x: trim(x))) AS role
  FROM responses WHERE dev_type IS NOT NULL AND country IS NOT NULL),
c AS (SELECT country, role, count(*) AS n FROM t GROUP BY country, role),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, role ASC) AS rk FROM c)
SELECT country, role AS Most_Common_DevType, CAST(n AS BIGINT) AS CountPerDevType FROM r WHERE rk = 1
