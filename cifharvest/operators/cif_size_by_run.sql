-- Number and size of stored structure files per run.
WITH p AS (SELECT DISTINCT response_id, run_id, octet_length(content) AS n FROM payload_responses
           WHERE kind = 'cif' AND status = 200)
SELECT run_id, count(*) AS files, sum(n) AS total_bytes, max(n) AS max_bytes, sum(n) / count(*) AS mean_bytes
FROM p GROUP BY run_id
