SELECT booking_id, partner_id, partner_name, partner_email, guest_name, service_date, expected_net_revenue,
       (service_date - DATE '2025-06-15')::INT AS days_until
FROM bookings JOIN partners USING (partner_id)
WHERE status = 'scheduled' AND service_date BETWEEN '2025-06-16' AND '2025-07-15'
