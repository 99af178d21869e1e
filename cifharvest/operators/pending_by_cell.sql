-- Catalogue entries of every searched cell that the ledger lacks.
WITH grid AS (
    SELECT DISTINCT r.run_id, r.started_at, a.anion, n.num_elements
    FROM harvest_runs r
    CROSS JOIN LATERAL (SELECT unnest(r.anions) AS anion) a
    CROSS JOIN LATERAL (SELECT unnest(r.num_elements) AS num_elements) n
    WHERE r.mode = 'normal'),
  ledger AS (
    SELECT id, min(logged_at) AS first_logged_at FROM (
      SELECT trim(line, ' ' || chr(9) || chr(13)) AS id, logged_at FROM ledger_lines) WHERE id <> '' GROUP BY id),
  cells AS (SELECT DISTINCT anion, num_elements FROM grid)
SELECT c.anion, c.num_elements, e.id
FROM cells c JOIN catalog_entries e ON e.num_elements = c.num_elements AND list_contains(e.anions, c.anion)
WHERE e.content_type = 'EXPERIMENTAL_INORGANIC' AND e.id NOT IN (SELECT id FROM ledger)
