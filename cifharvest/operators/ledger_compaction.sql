-- One typed ledger row per id with the run of its earliest line (no run first on ties).
WITH l AS (SELECT trim(line, ' ' || chr(9) || chr(13)) AS id, run_id, logged_at FROM ledger_lines),
  r AS (SELECT id, run_id, logged_at,
               row_number() OVER (PARTITION BY id ORDER BY logged_at, run_id IS NOT NULL, run_id) AS rn
        FROM l WHERE id <> '')
SELECT id, 'cif' AS kind, run_id, logged_at AS first_logged_at FROM r WHERE rn = 1
