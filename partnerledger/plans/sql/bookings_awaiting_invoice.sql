WITH charges AS ({{plans/charges}})
SELECT booking_id, partner_id, partner_name, partner_email, guest_name, service_date, final_net_revenue,
       service_date + 30 AS billable_from, service_date + 30 <= DATE '2025-06-15' AS billable_now
FROM bookings JOIN partners USING (partner_id)
WHERE status = 'completed' AND booking_id NOT IN (SELECT booking_id FROM charges)
