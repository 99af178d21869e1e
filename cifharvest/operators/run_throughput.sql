-- Responses landed per run and minute, over all three kinds of request.
WITH landed AS (
    SELECT run_id, received_at, status, status = 200 AND coalesce(contains(content_type, 'application/xml'), false) AS ok
    FROM search_responses
    UNION ALL SELECT run_id, received_at, status, status = 200 FROM property_responses
    UNION ALL SELECT run_id, received_at, status, status = 200 FROM (
        SELECT DISTINCT response_id, run_id, received_at, status FROM payload_responses))
SELECT run_id, date_trunc('minute', received_at) AS minute, count(status) AS responses,
       count(*) FILTER (status IS NOT NULL AND NOT ok) AS failed, count(*) - count(status) AS unanswered
FROM landed GROUP BY ALL
