WITH updates AS (
    FROM ({{jobs/booking_requests}})
    WHERE route = 'booking_update' AND guest IS NOT NULL AND NOT bad_stay AND NOT bad_outcome
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY received_at DESC, request_id DESC) = 1
),
merged AS (
    SELECT booking_id, partner_id, guest_name, service_date, status, expected_net_revenue, final_net_revenue,
           invoiced, updated_at
    FROM bookings ANTI JOIN updates USING (booking_id)
    UNION ALL
    SELECT booking_id, b.partner_id, guest, stay_day, state, expected, confirmed, invoiced, received_at
    FROM bookings b JOIN updates USING (booking_id)
)
SELECT * FROM merged ANTI JOIN (FROM api_requests WHERE route = 'booking_delete') USING (booking_id)
