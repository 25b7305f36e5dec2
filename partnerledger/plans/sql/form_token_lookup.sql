WITH tokens AS (SELECT token FROM api_requests WHERE token IS NOT NULL UNION SELECT unique_token FROM verification_forms),
known AS (SELECT unique_token AS token, status, partner_id, partner_name FROM verification_forms JOIN partners USING (partner_id))
SELECT token, 'open' AS outcome, partner_id, partner_name, 'June 15, 2025' AS deadline_text,
       (SELECT count(*) FROM bookings b
        WHERE b.partner_id = known.partner_id AND service_date BETWEEN '2025-03-15' AND '2026-06-15') AS booking_count
FROM known WHERE status IS DISTINCT FROM 'submitted'
UNION ALL BY NAME
SELECT token, 'already_submitted' AS outcome FROM known WHERE status = 'submitted'
UNION ALL BY NAME
SELECT token, 'not_found' AS outcome FROM tokens ANTI JOIN known USING (token)
