WITH RECURSIVE changes AS (
    SELECT booking_id, 'edit' AS kind, request_id, received_at, guest, stay_day, state AS status, expected,
           confirmed AS final_revenue
    FROM ({{jobs/booking_requests}})
    WHERE route = 'booking_update' AND guest IS NOT NULL AND NOT bad_stay AND NOT bad_outcome
    UNION ALL BY NAME
    SELECT booking_id, 'verdict' AS kind, request_id, received_at, status, final_revenue, rescheduled_date, notes
    FROM ({{jobs/applied_verdicts}})
    UNION ALL BY NAME
    SELECT DISTINCT booking_id, 'delete' AS kind, request_id, received_at FROM api_requests WHERE route = 'booking_delete'
    UNION ALL BY NAME
    SELECT DISTINCT b.booking_id, 'delete' AS kind, request_id, received_at
    FROM api_requests JOIN partners USING (partner_id) JOIN bookings b USING (partner_id)
    WHERE route = 'partner_delete'
), steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY received_at, request_id) AS version FROM changes
), versions AS (
    SELECT booking_id, 0::BIGINT AS version, 'stored' AS change_kind, NULL::BIGINT AS request_id,
           NULL::TIMESTAMP AS valid_from, partner_id, guest_name, service_date, status, expected_net_revenue,
           final_net_revenue, rescheduled_date, verification_date, notes
    FROM bookings
    UNION ALL
    SELECT v.booking_id, s.version, kind, s.request_id, received_at, partner_id, coalesce(guest, guest_name),
           coalesce(stay_day, service_date), if(kind = 'delete', v.status, s.status),
           coalesce(expected, expected_net_revenue),
           if(kind = 'edit' OR s.status = 'completed', final_revenue, final_net_revenue),
           if(kind = 'verdict' AND s.status = 'rescheduled', s.rescheduled_date, v.rescheduled_date),
           if(kind = 'verdict', received_at, verification_date), if(kind = 'verdict', s.notes, v.notes)
    FROM versions v JOIN steps s ON s.booking_id = v.booking_id AND s.version = v.version + 1
    WHERE change_kind <> 'delete'
)
SELECT booking_id, version, change_kind, request_id, valid_from,
       lead(valid_from) OVER (PARTITION BY booking_id ORDER BY version) AS valid_to,
       * EXCLUDE (booking_id, version, change_kind, request_id, valid_from)
FROM versions
