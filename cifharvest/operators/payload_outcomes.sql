-- Distinct responses and ids per run, kind and outcome.
WITH payloads AS (
    SELECT DISTINCT response_id, run_id, id, kind, status, received_at, CASE WHEN status IS NULL THEN 'network_error' WHEN status = 200 THEN 'ok'
         WHEN kind = 'cif' AND status = 403 AND contains(CAST(content AS VARCHAR), 'Cif download limit exceeded')
         THEN 'quota_exceeded' ELSE 'http_error' END AS outcome
    FROM payload_responses)
SELECT run_id, kind, outcome, count(*) AS responses, count(DISTINCT id) AS ids
FROM payloads GROUP BY run_id, kind, outcome
