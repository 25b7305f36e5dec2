SELECT partner_id, partner_name, report_month, form_id, status, sent_date, submitted_date,
       coalesce(status = 'sent' AND sent_date < '2025-06-12', false) AS overdue
FROM verification_forms JOIN partners USING (partner_id)
QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY report_month DESC, form_id DESC) = 1
