SELECT request_id, f.partner_id,
       CASE WHEN unique_token IS NULL THEN 'unknown_token'
            WHEN coalesce(guest, '') = '' OR coalesce(day_text, '') = '' OR expected_text IS NULL THEN 'missing_field'
            WHEN bad_stay THEN 'invalid_value'
            WHEN p.partner_id IS NULL THEN 'unknown_partner' END AS reason,
       if(reason IS NULL, guest, NULL) AS guest_name,
       if(reason IS NULL, stay_day, NULL) AS service_date,
       if(reason IS NULL, expected, NULL) AS expected_net_revenue,
       if(reason IS NULL, nullif(doc ->> 'notes', ''), NULL) AS notes,
       if(reason IS NULL, 'scheduled', NULL) AS status
FROM ({{jobs/booking_requests}})
LEFT JOIN verification_forms f ON unique_token = token
LEFT JOIN partners p ON p.partner_id = f.partner_id
WHERE route = 'portal_booking'
