SELECT unique_token, partner_id, report_month, partner_name, partner_email, sent_date,
       (DATE '2025-06-15' - sent_date::DATE)::INT AS days_waiting,
       NOT EXISTS (FROM verification_forms later
                   WHERE later.partner_id = f.partner_id AND later.report_month > f.report_month) AS is_latest
FROM verification_forms f JOIN partners USING (partner_id)
WHERE status = 'sent' AND sent_date < '2025-06-12'
