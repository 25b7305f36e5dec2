-- The verdicts of accepted submissions on the partner's own bookings, numbered in the order they take effect.
SELECT v.*, s.received_at, row_number() OVER (ORDER BY s.received_at, request_id) AS place
FROM ({{plans/checked_submissions}}) s
JOIN ({{plans/submission_verdicts}}) v USING (request_id)
SEMI JOIN bookings b ON b.booking_id = v.booking_id AND b.partner_id = s.partner_id
WHERE outcome = 'accepted' AND actionable
