SELECT CAST(hits AS BIGINT) AS user_acc, CASE WHEN base > 0 THEN CAST(((20000 * hits + base) // (2 * base)) / 100.0 AS DOUBLE) END AS acc_per
FROM (SELECT count(*) FILTER (WHERE (so_account = 'Yes') AND (so_account IS NOT NULL)) AS hits,
             count(*) FILTER (WHERE so_account IS NOT NULL) AS base
      FROM responses) t
