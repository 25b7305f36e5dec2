SELECT booking_id, partner_id, partner_name, partner_email, guest_name, service_date, expected_net_revenue,
       (DATE '2025-06-15' - service_date)::INT AS days_since
FROM bookings JOIN partners USING (partner_id)
WHERE status = 'scheduled' AND service_date <= '2025-06-15'
