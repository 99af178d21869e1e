-- Payload responses without landed copies.
SELECT DISTINCT response_id, run_id, id, kind, status, content_type, content, received_at FROM payload_responses
