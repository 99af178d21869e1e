-- Typed ledger rows to add: the earliest stored candidate per (id, kind) not yet recorded.
WITH ledger AS (
    SELECT id, min(logged_at) AS first_logged_at FROM (
      SELECT trim(line, ' ' || chr(9) || chr(13)) AS id, logged_at FROM ledger_lines) WHERE id <> '' GROUP BY id),
  c AS (SELECT DISTINCT response_id, id, kind, run_id, received_at FROM payload_responses WHERE status = 200),
  r AS (SELECT *, row_number() OVER (PARTITION BY id, kind ORDER BY received_at, response_id) AS rn FROM c)
SELECT id, kind, run_id, received_at FROM r
WHERE rn = 1 AND NOT (kind = 'cif' AND id IN (SELECT id FROM ledger))
