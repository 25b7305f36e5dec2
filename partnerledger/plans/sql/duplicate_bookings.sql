SELECT booking_id, first_value(booking_id) OVER stay AS original_booking_id, partner_id, service_date, guest_key,
       count(*) OVER stay AS group_size, status, expected_net_revenue
FROM ({{plans/keyed_bookings}})
WHERE guest_key IS NOT NULL
WINDOW stay AS (PARTITION BY partner_id, service_date, guest_key ORDER BY reported_date NULLS LAST, booking_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY booking_id <> original_booking_id
