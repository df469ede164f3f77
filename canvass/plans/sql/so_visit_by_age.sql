SELECT age, so_visit_freq, CAST(n AS BIGINT) AS respondents, CASE WHEN sum(n) OVER (PARTITION BY age) > 0 THEN CAST(((20000 * (n) + (sum(n) OVER (PARTITION BY age))) // (2 * (sum(n) OVER (PARTITION BY age)))) / 100.0 AS DOUBLE) END AS percent
FROM (SELECT age, so_visit_freq, count(*) AS n FROM responses WHERE (age IS NOT NULL AND age <> 'NA') AND (so_visit_freq IS NOT NULL AND so_visit_freq <> 'NA') GROUP BY age, so_visit_freq) t
