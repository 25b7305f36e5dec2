WITH RECURSIVE messages AS MATERIALIZED (
    SELECT row_number() OVER () AS message, feed, coalesce(kind, 'unknown') AS kind, received_at,
           received_at >= DATE '2025-06-08' AS recent,
           if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL)::JSON AS doc
    FROM (SELECT 'api_requests' AS feed, route AS kind, received_at, body FROM api_requests
          UNION ALL
          SELECT 'payment_events', event_type, received_at, body FROM ({{plans/provider_events}}))
),
nodes AS (
    SELECT message, '$' AS place, doc AS node FROM messages
    UNION ALL
    SELECT message, place || if(json_type(node) = 'ARRAY', '[]', '.' || regexp_replace(child.key, '[0-9]+', '#', 'g')),
           coalesce(child.value, 'null'::JSON)
    FROM (FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY')), json_each(node) child
),
shapes AS (
    SELECT DISTINCT message, place AS path,
           CASE WHEN node IS NULL THEN 'broken'
                WHEN json_type(node) IN ('OBJECT', 'ARRAY', 'NULL', 'BOOLEAN') THEN lower(json_type(node))
                WHEN json_type(node) <> 'VARCHAR' THEN 'number'
                WHEN content = '' THEN 'empty_text'
                WHEN content SIMILAR TO '-?\d+(\.\d+)?' THEN 'decimal_text'
                WHEN content SIMILAR TO '\d{4}-\d\d-\d\d' AND year(try_cast(content AS DATE)) > 0 THEN 'date_text'
                ELSE 'text' END AS shape
    FROM (SELECT *, node ->> '$' AS content FROM nodes)
),
kinds AS (
    SELECT feed, kind, count(*) AS kind_count, bool_or(recent) AS has_recent, bool_or(NOT recent) AS has_earlier,
           CASE WHEN feed = 'payment_events' THEN
                    ['event_type', 'resource', 'resource.id', 'resource.status',
                     'resource.amount', 'resource.amount.value']
                WHEN kind IN ('booking_report', 'admin_booking', 'portal_booking', 'booking_update') THEN
                    ['guest_name', 'service_date', 'expected_net_revenue', 'status', 'final_net_revenue', 'notes']
                WHEN kind IN ('partner_create', 'partner_update') THEN
                    ['name', 'email', 'contact_info', 'commission_rate', 'commission_type', 'flat_rate_amount']
                WHEN kind = 'note_add' THEN ['note']
                WHEN kind = 'form_submit' THEN ['status_#', 'final_revenue_#', 'rescheduled_date_#', 'notes_#']
                WHEN kind = 'template_update' THEN
                    ['name', 'subject', 'html_body', 'variables', 'variables[]', 'is_active', 'send_delay_days']
                ELSE [] END AS declared
    FROM messages GROUP BY feed, kind
)
SELECT feed, kind, path, shape, path = '$' OR list_contains(declared, path[3:]) AS is_read,
       CASE WHEN bool_and(recent) AND has_earlier THEN 'new'
            WHEN NOT bool_or(recent) AND has_recent THEN 'gone'
            ELSE 'steady' END AS trend,
       count(*) AS message_count, count(*) FILTER (recent) AS recent_count, kind_count,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM shapes JOIN messages USING (message) JOIN kinds USING (feed, kind)
GROUP BY feed, kind, path, shape, declared, has_earlier, has_recent, kind_count
