SELECT org_size, purchase_influence, CAST(n AS BIGINT) AS respondents, CASE WHEN sum(n) OVER (PARTITION BY org_size) > 0 THEN CAST(((20000 * (n) + (sum(n) OVER (PARTITION BY org_size))) // (2 * (sum(n) OVER (PARTITION BY org_size)))) / 100.0 AS DOUBLE) END AS percent
FROM (SELECT org_size, purchase_influence, count(*) AS n FROM responses WHERE (org_size IS NOT NULL AND org_size <> 'NA') AND (purchase_influence IS NOT NULL AND purchase_influence <> 'NA') GROUP BY org_size, purchase_influence) t
