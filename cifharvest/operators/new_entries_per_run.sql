-- Entries each normal run could newly find per cell since the previous run of that cell.
WITH grid AS (
    SELECT DISTINCT r.run_id, r.started_at, a.anion, n.num_elements
    FROM harvest_runs r
    CROSS JOIN LATERAL (SELECT unnest(r.anions) AS anion) a
    CROSS JOIN LATERAL (SELECT unnest(r.num_elements) AS num_elements) n
    WHERE r.mode = 'normal'),
  w AS (SELECT *, lag(run_id) OVER (PARTITION BY anion, num_elements ORDER BY started_at) AS prev_run_id,
               lag(started_at) OVER (PARTITION BY anion, num_elements ORDER BY started_at) AS prev_started_at FROM grid)
SELECT w.run_id, w.anion, w.num_elements, w.prev_run_id,
       (SELECT count(*) FROM catalog_entries c
        WHERE c.content_type = 'EXPERIMENTAL_INORGANIC' AND c.num_elements = w.num_elements
          AND list_contains(c.anions, w.anion) AND c.added_at < w.started_at
          AND (w.prev_started_at IS NULL OR c.added_at >= w.prev_started_at)) AS new_entries
FROM w
