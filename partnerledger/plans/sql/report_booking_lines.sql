SELECT booking_id, partner_id,
       if(service_date > '2025-06-15', 'Scheduled', 'Needs Verification') AS status_text,
       row_number() OVER (PARTITION BY partner_id, status_text ORDER BY service_date, booking_id) AS sort_position,
       guest_name.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
                 .replace('"', '&#34;').replace('''', '&#39;') AS guest_html,
       strftime(service_date, '%B %-d, %Y') AS date_text,
       '$' || expected_net_revenue AS revenue_text
FROM bookings JOIN partners USING (partner_id)
WHERE status = 'scheduled'
