SELECT event_time::DATE AS event_day, coalesce(event_type, 'unreadable') AS event_type, count(*) AS delivery_count,
       count(DISTINCT event_id) AS event_count,
       count(*) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS late_count,
       max(received_at) AS last_received_at
FROM ({{plans/provider_events}})
GROUP BY 1, 2
