-- Structure files whose bytes an earlier response had already delivered.
WITH files AS (
    SELECT DISTINCT 'payload' AS source, response_id, run_id, id, received_at, content
    FROM payload_responses WHERE kind = 'cif' AND status = 200 AND content IS NOT NULL
    UNION ALL SELECT DISTINCT 'rerun', response_id, run_id, id, received_at, content
    FROM rerun_payload_responses WHERE kind = 'cif' AND status = 200 AND content IS NOT NULL),
  ranked AS (
    SELECT *, row_number() OVER w AS n, first_value(source) OVER w AS first_source,
           first_value(response_id) OVER w AS first_response_id, first_value(id) OVER w AS first_id
    FROM files WINDOW w AS (PARTITION BY content ORDER BY received_at, source, response_id))
SELECT source, response_id, run_id, id, first_source, first_response_id, id = first_id AS same_id,
       CAST(octet_length(content) AS BIGINT) AS bytes
FROM ranked WHERE n > 1
