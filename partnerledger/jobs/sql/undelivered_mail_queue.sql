WITH attempts AS (
    SELECT *, row_number() OVER (ORDER BY sent_at NULLS FIRST, email_id) AS place
    FROM email_activity_log WHERE status IN ('sent', 'failed', 'bounced')
),
marked AS (
    SELECT *, max(place) OVER mail AS last_place, max(if(status = 'sent', place, 0)) OVER mail AS last_sent,
           max(if(status = 'bounced', place, 0)) OVER address > max(if(status = 'sent', place, 0)) OVER address AS dead
    FROM attempts
    WINDOW address AS (PARTITION BY recipient_email),
           mail AS (PARTITION BY recipient_email, subject, template_key, related_booking_id, related_invoice_id)
),
undelivered AS (
    SELECT *, count(*) OVER (PARTITION BY last_place) AS attempt_count
    FROM marked WHERE place > last_sent QUALIFY place = last_place
)
SELECT email_id, partner_id, recipient_email, subject, status, attempt_count, if(dead, 'fix_address', 'resend') AS action,
       if(dead, NULL, row_number() OVER (PARTITION BY dead ORDER BY place)) AS queue_position,
       DATE '2025-06-15' + ((queue_position - 1) // 2000)::INT AS send_on
FROM undelivered
