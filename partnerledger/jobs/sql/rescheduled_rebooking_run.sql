WITH keyed AS ({{plans/keyed_bookings}}),
moved AS (
    SELECT *,
           CASE WHEN partner_id NOT IN (SELECT partner_id FROM partners) THEN 'unknown_partner'
                WHEN rescheduled_date IS NULL OR rescheduled_date = service_date THEN 'no_new_date' END AS obstacle,
           (SELECT min(booking_id) FROM keyed k
            WHERE k.partner_id = m.partner_id AND k.guest_key IS NOT DISTINCT FROM m.guest_key
              AND k.service_date = m.rescheduled_date) AS found
    FROM keyed m WHERE status = 'rescheduled'
),
judged AS (
    SELECT *,
           CASE WHEN obstacle IS NOT NULL THEN obstacle WHEN found IS NOT NULL THEN 'already_booked'
                WHEN booking_id = min(booking_id) OVER (PARTITION BY partner_id, guest_key, rescheduled_date, obstacle)
                    THEN 'created'
                ELSE 'duplicate' END AS outcome
    FROM moved
)
SELECT booking_id, partner_id, outcome, if(outcome = 'already_booked', found, NULL) AS existing_booking_id,
       if(outcome = 'created', guest_name, NULL) AS guest_name,
       if(outcome = 'created', rescheduled_date, NULL) AS new_service_date,
       if(outcome = 'created', expected_net_revenue, NULL) AS expected_net_revenue
FROM judged
