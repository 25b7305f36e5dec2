SELECT partner_id, DATE '2025-05-01' AS report_month, partner_email AS recipient_email,
       coalesce(t.traffic_delivered, 0) AS traffic_delivered, coalesce(t.warm_leads_sent, 0) AS warm_leads_sent, b.*,
       CASE WHEN to_verify_count = 0 THEN 'none' WHEN unique_token IS NULL THEN 'created' ELSE 'reused' END
           AS form_action,
       if(to_verify_count > 0, unique_token, NULL) AS reused_token,
       'Monthly Partner Report - May 2025' AS subject, DATE '2025-06-15' AS deadline
FROM partners p
LEFT JOIN (FROM monthly_traffic_reports WHERE report_month = '2025-05-01') t USING (partner_id)
LEFT JOIN (FROM verification_forms WHERE report_month = '2025-05-01') USING (partner_id),
LATERAL (
    SELECT count(*) FILTER (service_date > '2025-06-15') AS upcoming_count,
           coalesce(sum(expected_net_revenue) FILTER (service_date > '2025-06-15'), 0)::DECIMAL(20,2)
               AS upcoming_revenue,
           count(*) FILTER (service_date <= '2025-06-15') AS to_verify_count,
           coalesce(sum(expected_net_revenue) FILTER (service_date <= '2025-06-15'), 0)::DECIMAL(20,2)
               AS to_verify_revenue
    FROM bookings WHERE partner_id = p.partner_id AND status = 'scheduled'
) b
