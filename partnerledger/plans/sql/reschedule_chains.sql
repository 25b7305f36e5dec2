WITH RECURSIVE keyed AS ({{plans/keyed_bookings}}),
successors AS (
    SELECT a.booking_id, min(b.booking_id) AS successor
    FROM keyed a
    JOIN keyed b ON b.partner_id = a.partner_id AND b.guest_key = a.guest_key AND b.service_date = a.rescheduled_date
    WHERE a.status = 'rescheduled' AND a.rescheduled_date > a.service_date
    GROUP BY 1
),
walk AS (
    SELECT booking_id, booking_id AS reached, 0 AS hops FROM bookings WHERE status = 'rescheduled'
    UNION ALL
    SELECT w.booking_id, s.successor, hops + 1 FROM walk w JOIN successors s ON s.booking_id = w.reached
)
SELECT a.booking_id, a.partner_id, z.booking_id AS final_booking_id, z.status AS final_status,
       z.service_date AS final_service_date, hops, (z.service_date - a.service_date)::INT AS days_moved
FROM walk w JOIN bookings a ON a.booking_id = w.booking_id JOIN bookings z ON z.booking_id = w.reached
QUALIFY hops = max(hops) OVER (PARTITION BY a.booking_id)
