SELECT s.request_id, s.partner_id, report_month, outcome,
       count(*) FILTER (b.partner_id = s.partner_id) AS applied_count,
       count(*) FILTER (b.partner_id <> s.partner_id) AS foreign_count,
       count(v.booking_id) FILTER (b.partner_id IS NULL) AS unknown_count
FROM ({{plans/checked_submissions}}) s
LEFT JOIN (FROM ({{plans/submission_verdicts}}) WHERE actionable) v
       ON v.request_id = if(outcome = 'accepted', s.request_id, NULL)
LEFT JOIN bookings b ON b.booking_id = v.booking_id
GROUP BY ALL
