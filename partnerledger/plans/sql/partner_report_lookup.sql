WITH traffic AS (
    FROM monthly_traffic_reports WHERE report_month = '2025-04-01'
    QUALIFY report_id = min(report_id) OVER (PARTITION BY partner_id)
),
listed AS (
    SELECT *, if(service_date > '2025-06-15', 'scheduled', 'needs_verification') AS section,
           row_number() OVER (PARTITION BY partner_id, section ORDER BY service_date, booking_id) AS sort_position
    FROM bookings WHERE status = 'scheduled'
)
SELECT partner_id, booking_id, DATE '2025-04-01' AS report_month, partner_name, partner_email,
       if(report_id IS NULL, 0, traffic_delivered) AS traffic_delivered,
       if(report_id IS NULL, 0, warm_leads_sent) AS warm_leads_sent,
       section, sort_position, guest_name, service_date, expected_net_revenue
FROM partners LEFT JOIN traffic USING (partner_id) LEFT JOIN listed USING (partner_id)
