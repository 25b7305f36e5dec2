SELECT booking_id, partner_id, guest_name, service_date,
       CASE WHEN status = 'scheduled' THEN if(service_date > '2025-06-15', 'upcoming', 'needs_verification')
            WHEN status IN ('completed', 'canceled', 'rescheduled') THEN status
            ELSE 'unknown' END AS stage,
       coalesce(nullif(final_net_revenue, 0), expected_net_revenue) AS display_revenue,
       row_number() OVER (ORDER BY service_date DESC, booking_id DESC) AS sort_position
FROM bookings
