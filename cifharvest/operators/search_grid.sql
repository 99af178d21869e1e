-- Every distinct (anion, element count) pair of each normal run with its search text.
WITH grid AS (
    SELECT DISTINCT r.run_id, r.started_at, a.anion, n.num_elements
    FROM harvest_runs r
    CROSS JOIN LATERAL (SELECT unnest(r.anions) AS anion) a
    CROSS JOIN LATERAL (SELECT unnest(r.num_elements) AS num_elements) n
    WHERE r.mode = 'normal')
SELECT run_id, anion, num_elements,
       'composition : ' || anion || ' AND numberofelements : ' || CAST(num_elements AS VARCHAR) AS query
FROM grid
