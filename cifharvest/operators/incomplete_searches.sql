-- Cells of normal runs with pages that never came back usable.
WITH p AS (
    SELECT s.run_id, s.anion, s.num_elements, s.page,
           max(CASE WHEN s.status = 200 AND s.content_type IS NOT NULL AND contains(s.content_type, 'application/xml')
                    THEN 1 ELSE 0 END) AS ok
    FROM search_responses s JOIN harvest_runs r ON r.run_id = s.run_id AND r.mode = 'normal'
    GROUP BY ALL)
SELECT run_id, anion, num_elements, CAST(count(*) AS INTEGER) AS pages, CAST(sum(ok) AS INTEGER) AS accepted,
       list_sort(list(page) FILTER (WHERE ok = 0)) AS failed_pages
FROM p GROUP BY run_id, anion, num_elements HAVING sum(ok) < count(*)
