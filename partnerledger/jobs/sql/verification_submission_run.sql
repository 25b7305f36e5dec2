WITH verdicts AS ({{jobs/applied_verdicts}}),
last_of_kind AS (FROM verdicts QUALIFY place = max(place) OVER (PARTITION BY booking_id, status)),
last_of_all AS (
    SELECT *, count(*) OVER (PARTITION BY booking_id) AS given
    FROM verdicts QUALIFY place = max(place) OVER (PARTITION BY booking_id)
)
SELECT booking_id, partner_id, service_date, coalesce(v.status, b.status) AS status,
       if(c.place IS NULL, final_net_revenue, c.final_revenue) AS final_net_revenue,
       if(r.place IS NULL, b.rescheduled_date, r.rescheduled_date) AS rescheduled_date,
       coalesce(v.received_at, verification_date) AS verification_date,
       if(v.place IS NULL, b.notes, v.notes) AS notes, coalesce(given, 0) AS verdict_count
FROM bookings b
LEFT JOIN last_of_all v USING (booking_id)
LEFT JOIN (FROM last_of_kind WHERE status = 'completed') c USING (booking_id)
LEFT JOIN (FROM last_of_kind WHERE status = 'rescheduled') r USING (booking_id)
