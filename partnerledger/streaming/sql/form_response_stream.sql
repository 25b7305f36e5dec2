SELECT unique_token, f.partner_id, sent_date, count(DISTINCT request_id) AS response_count,
       min(received_at) AS first_response_at,
       CASE WHEN response_count > 0 THEN 'answered'
            WHEN sent_date + INTERVAL 72 HOUR > '2025-06-15 08:00' THEN 'waiting'
            ELSE 'timed_out' END AS response_state
FROM verification_forms f
LEFT JOIN (FROM api_requests WHERE route = 'form_submit')
       ON token = unique_token AND received_at BETWEEN sent_date AND sent_date + INTERVAL 72 HOUR
WHERE sent_date IS NOT NULL AND status IS DISTINCT FROM 'submitted'
GROUP BY 1, 2, 3
