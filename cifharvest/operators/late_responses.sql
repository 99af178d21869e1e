-- Responses landing at or after the start of the next run.
WITH payloads AS (
    SELECT DISTINCT response_id, run_id, id, kind, status, received_at, CASE WHEN status IS NULL THEN 'network_error' WHEN status = 200 THEN 'ok'
         WHEN kind = 'cif' AND status = 403 AND contains(CAST(content AS VARCHAR), 'Cif download limit exceeded')
         THEN 'quota_exceeded' ELSE 'http_error' END AS outcome
    FROM payload_responses),
  runs AS (SELECT run_id, started_at, lead(run_id) OVER (ORDER BY started_at) AS next_run_id,
                  lead(started_at) OVER (ORDER BY started_at) AS next_started_at FROM harvest_runs),
  rows AS (SELECT 'search' AS source, response_id AS row_id, run_id, received_at FROM search_responses
           UNION ALL SELECT 'property', chunk_id, run_id, received_at FROM property_responses
           UNION ALL SELECT 'payload', response_id, run_id, received_at FROM payloads)
SELECT x.source, x.row_id, x.run_id, x.received_at, r.next_run_id
FROM rows x JOIN runs r ON r.run_id = x.run_id
WHERE r.next_run_id IS NOT NULL AND x.received_at >= r.next_started_at
