SELECT request_id AS note_id, partner_id, partner_name, doc ->> 'note' AS note,
       coalesce(nullif(actor, ''), 'admin') AS created_by, received_at AS created_at,
       row_number() OVER (PARTITION BY partner_id ORDER BY received_at DESC, request_id DESC) AS sort_position,
       if(row_number() OVER feed <= 50, row_number() OVER feed, NULL)::INT AS feed_position
FROM ({{jobs/distinct_requests}}) r JOIN partners USING (partner_id)
WHERE route = 'note_add' AND (doc ->> 'note') IS NOT NULL
  AND NOT EXISTS (FROM api_requests d WHERE d.route = 'note_delete' AND d.note_id = r.request_id)
WINDOW feed AS (ORDER BY received_at DESC, request_id DESC)
