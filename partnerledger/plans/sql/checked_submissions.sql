-- Each posted form with its form's partner and month, and whether it is accepted.
SELECT request_id, received_at, f.partner_id, report_month,
       CASE WHEN unique_token IS NULL THEN 'unknown_token'
            WHEN doc IS NULL THEN 'bad_body'
            WHEN status = 'submitted' OR count(doc) OVER (PARTITION BY token ORDER BY received_at, request_id) > 1
                THEN 'already_submitted'
            ELSE 'accepted' END AS outcome
FROM ({{jobs/distinct_requests}}) LEFT JOIN verification_forms f ON unique_token = token
WHERE route = 'form_submit'
