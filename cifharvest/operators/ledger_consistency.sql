-- Ids on one side only: ledger without stored file, or stored file without ledger line.
WITH ledger AS (
    SELECT id, min(logged_at) AS first_logged_at FROM (
      SELECT trim(line, ' ' || chr(9) || chr(13)) AS id, logged_at FROM ledger_lines) WHERE id <> '' GROUP BY id),
  stored AS (SELECT DISTINCT id FROM payload_responses WHERE kind = 'cif' AND status = 200)
SELECT id, 'ledger_only' AS side FROM ledger WHERE id NOT IN (SELECT id FROM stored)
UNION ALL
SELECT id, 'payload_only' FROM stored WHERE id NOT IN (SELECT id FROM ledger)
