SELECT unique_token, booking_id, partner_id,
       row_number() OVER (PARTITION BY unique_token ORDER BY service_date, booking_id) AS sort_position,
       guest_name, service_date, b.status, expected_net_revenue
FROM verification_forms f JOIN partners USING (partner_id) JOIN bookings b USING (partner_id)
WHERE f.status IS DISTINCT FROM 'submitted' AND service_date BETWEEN '2025-03-15' AND '2026-06-15'
