-- Catalogue entries each normal run's grid selects.
WITH grid AS (
    SELECT DISTINCT r.run_id, r.started_at, a.anion, n.num_elements
    FROM harvest_runs r
    CROSS JOIN LATERAL (SELECT unnest(r.anions) AS anion) a
    CROSS JOIN LATERAL (SELECT unnest(r.num_elements) AS num_elements) n
    WHERE r.mode = 'normal')
SELECT g.run_id, g.anion, g.num_elements, c.id
FROM grid g JOIN catalog_entries c
  ON c.num_elements = g.num_elements AND list_contains(c.anions, g.anion)
WHERE c.content_type = 'EXPERIMENTAL_INORGANIC' AND c.added_at < g.started_at
