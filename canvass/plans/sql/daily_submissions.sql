WITH d AS (SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, count(*) AS n FROM responses GROUP BY 1)
SELECT day, CAST(n AS BIGINT) AS rows, CAST(sum(n) OVER (ORDER BY day) AS BIGINT) AS cumulative_rows FROM d
