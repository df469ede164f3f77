SELECT CAST(count(response_id) AS BIGINT) AS responses FROM responses
