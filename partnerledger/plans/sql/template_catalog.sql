SELECT template_key, row_number() OVER (ORDER BY template_name, template_id)::INT AS sort_position, template_name,
       is_active, send_trigger, count(email_id) AS mail_count, count(*) FILTER (status = 'sent') AS sent_count,
       count(*) FILTER (status = 'failed') AS failed_count, count(*) FILTER (status = 'bounced') AS bounced_count,
       max(sent_at) FILTER (status = 'sent') AS last_sent_at
FROM email_templates LEFT JOIN email_activity_log USING (template_key)
GROUP BY template_id, template_key, template_name, is_active, send_trigger
