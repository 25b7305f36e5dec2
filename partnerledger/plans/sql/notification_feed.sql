SELECT feed, notification_id,
       row_number() OVER (PARTITION BY feed ORDER BY n.created_at DESC NULLS FIRST, notification_id DESC)::INT
           AS sort_position,
       notification_type, title, message, partner_name, is_read, n.created_at,
       (SELECT count(*) FROM notifications WHERE NOT is_read) AS unread_count,
       (SELECT count(*) FROM notifications) AS total_count
FROM (SELECT 'all' AS feed, * FROM notifications UNION ALL SELECT 'unread', * FROM notifications WHERE NOT is_read) n
LEFT JOIN partners ON partner_id = related_partner_id
QUALIFY sort_position <= if(feed = 'all', 100, 50)
