SELECT unique_token, partner_id, report_month, if(reminded, 'overdue', status) AS status,
       if(reminded, TIMESTAMP '2025-06-15 09:00', updated_at) AS updated_at, reminded,
       if(reminded, partner_email, NULL) AS recipient_email, if(reminded, 'June 15, 2025', NULL) AS deadline_text
FROM (
    SELECT f.*, partner_email,
           (report_month = '2025-05-01' AND status = 'sent' AND partner_email IS NOT NULL) IS TRUE AS reminded
    FROM verification_forms f LEFT JOIN partners USING (partner_id)
)
