SELECT CAST(count(response_id) AS BIGINT) AS responses, country
FROM responses GROUP BY country
ORDER BY responses DESC, country ASC NULLS LAST LIMIT 5
