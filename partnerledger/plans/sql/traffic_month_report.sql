SELECT partner_id, row_number() OVER (ORDER BY partner_name, partner_id) AS sort_position, partner_name,
       partner_email, report_month, traffic_delivered, warm_leads_sent
FROM monthly_traffic_reports JOIN partners USING (partner_id)
WHERE report_month = '2025-05-01'
