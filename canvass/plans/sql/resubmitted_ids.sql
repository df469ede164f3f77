SELECT response_id, CAST(count(*) AS BIGINT) AS versions,
       min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted
FROM (SELECT DISTINCT * FROM responses WHERE response_id IS NOT NULL) d
GROUP BY response_id HAVING count(*) >= 2
