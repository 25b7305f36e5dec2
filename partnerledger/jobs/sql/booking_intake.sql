SELECT request_id, route, partner_id,
       CASE WHEN partner_id IS NULL OR coalesce(guest, '') = '' OR coalesce(day_text, '') = '' OR expected_text IS NULL
                 OR route = 'admin_booking' AND coalesce(state, '') = '' THEN 'missing_field'
            WHEN bad_stay OR route = 'admin_booking' AND bad_outcome THEN 'invalid_value'
            WHEN partner_name IS NULL THEN 'unknown_partner' END AS reason,
       if(reason IS NULL, guest, NULL) AS guest_name,
       if(reason IS NULL, stay_day, NULL) AS service_date,
       if(reason IS NULL, expected, NULL) AS expected_net_revenue,
       if(reason IS NULL, if(route = 'admin_booking', state, 'scheduled'), NULL) AS status,
       if(reason IS NULL AND route = 'admin_booking', confirmed, NULL) AS final_net_revenue
FROM ({{jobs/booking_requests}}) LEFT JOIN partners USING (partner_id)
WHERE route IN ('booking_report', 'admin_booking')
