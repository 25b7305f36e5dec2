SELECT notification_id, notification_type, if(marked, true, n.is_read) AS is_read, read_at,
       marked AND n.is_read IS NOT TRUE AS newly_read
FROM (
    SELECT *, EXISTS (FROM api_requests r WHERE route = 'notification_read' AND r.notification_id = s.notification_id)
              OR is_read IS FALSE AND EXISTS (FROM api_requests WHERE route = 'notification_read_all'
                                              AND received_at >= coalesce(s.created_at, '-infinity')) AS marked
    FROM notifications s
) n
ANTI JOIN (FROM api_requests WHERE route = 'notification_delete') USING (notification_id)
