-- The ledger as the set of finished ids.
SELECT id, min(logged_at) AS first_logged_at, count(*) AS lines
FROM (SELECT trim(line, ' ' || chr(9) || chr(13)) AS id, logged_at FROM ledger_lines) WHERE id <> '' GROUP BY id
