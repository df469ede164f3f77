WITH r AS (SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day,
                  (epoch_us(loaded_at) - epoch_us(submitted_at)) / 3600000000.0 AS delay FROM responses)
SELECT day, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE delay > 24) AS BIGINT) AS late_rows,
       CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE delay > 24)) + (count(*))) // (2 * (count(*)))) / 100.0 AS DOUBLE) END AS late_percent, max(delay) AS max_delay_hours
FROM r GROUP BY day
