WITH reminders AS (
    SELECT template_key, amount, row_number() OVER series AS reminder_number,
           i.status = 'paid' AND paid_date BETWEEN sent_at AND sent_at + INTERVAL 168 HOUR
               AND coalesce(lead(sent_at) OVER series > paid_date, true) AS credited
    FROM email_activity_log m JOIN invoices i ON invoice_id = related_invoice_id
    WHERE m.status = 'sent' AND sent_at IS NOT NULL
      AND template_key IN (SELECT template_key FROM email_templates WHERE send_trigger = 'payment_overdue')
    WINDOW series AS (PARTITION BY invoice_id ORDER BY sent_at, email_id)
)
SELECT template_key, reminder_number, count(*) AS reminder_count, count(*) FILTER (credited) AS credited_count,
       sum(if(credited, amount, 0))::DECIMAL(20,2) AS credited_amount
FROM reminders
GROUP BY ALL
