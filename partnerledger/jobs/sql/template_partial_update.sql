WITH updates AS (
    SELECT *, row_number() OVER (ORDER BY received_at, request_id) AS place
    FROM ({{jobs/distinct_requests}})
    WHERE route = 'template_update' AND doc IS NOT NULL
      AND coalesce(json_type(doc, 'name'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(doc, 'subject'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(doc, 'html_body'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(doc, 'is_active'), 'NULL') IN ('NULL', 'BOOLEAN')
      AND coalesce(json_type(doc, 'variables'), 'NULL') IN ('NULL', 'ARRAY')
      AND list_has_all(['VARCHAR'], json_type(doc, '$.variables[*]'))
      AND ((doc ->> 'send_delay_days') IS NULL OR json_type(doc, 'send_delay_days') IN ('BIGINT', 'UBIGINT')
           AND try_cast(doc ->> 'send_delay_days' AS INT) IS NOT NULL)
),
latest AS (
    SELECT template_key, arg_max(doc ->> 'name', place) AS new_name, arg_max(doc ->> 'subject', place) AS new_subject,
           arg_max(doc ->> 'html_body', place) AS new_body,
           arg_max(doc ->> 'variables', place)::JSON::VARCHAR[] AS new_variables,
           arg_max(doc ->> 'is_active', place)::BOOLEAN AS new_active,
           arg_max(doc ->> 'send_delay_days', place)::INT AS new_delay, max(received_at) AS edited_at
    FROM updates GROUP BY 1
)
SELECT template_key, coalesce(new_name, template_name) AS template_name, coalesce(new_subject, subject) AS subject,
       coalesce(new_body, html_body) AS html_body, coalesce(new_variables, variables) AS variables,
       coalesce(new_active, is_active) AS is_active, coalesce(new_delay, send_delay_days) AS send_delay_days,
       coalesce(edited_at, updated_at) AS updated_at
FROM email_templates LEFT JOIN latest USING (template_key)
