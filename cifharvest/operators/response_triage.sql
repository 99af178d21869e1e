-- One outcome per landed response.
SELECT 'search' AS source, response_id AS row_id, run_id,
       CASE WHEN status IS NULL THEN 'network_error'
            WHEN status = 200 THEN CASE WHEN content_type IS NULL OR NOT contains(content_type, 'application/xml')
                                        THEN 'bad_content_type' ELSE 'ok' END
            ELSE 'http_error' END AS outcome
FROM search_responses
UNION ALL
SELECT 'property', chunk_id, run_id,
       CASE WHEN status IS NULL THEN 'network_error' WHEN status = 200 THEN 'ok' ELSE 'http_error' END
FROM property_responses
UNION ALL
SELECT DISTINCT 'payload', response_id, run_id, CASE WHEN status IS NULL THEN 'network_error' WHEN status = 200 THEN 'ok'
         WHEN kind = 'cif' AND status = 403 AND contains(CAST(content AS VARCHAR), 'Cif download limit exceeded')
         THEN 'quota_exceeded' ELSE 'http_error' END FROM payload_responses
