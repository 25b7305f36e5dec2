WITH dangling (table_name, column_name, id) AS (
    SELECT 'bookings', 'partner_id', partner_id FROM bookings ANTI JOIN partners USING (partner_id)
    UNION ALL SELECT 'invoices', 'partner_id', partner_id FROM invoices ANTI JOIN partners USING (partner_id)
    UNION ALL SELECT 'invoice_line_items', 'invoice_id', invoice_id
    FROM invoice_line_items ANTI JOIN invoices USING (invoice_id)
    UNION ALL SELECT 'invoice_line_items', 'booking_id', booking_id
    FROM invoice_line_items ANTI JOIN bookings USING (booking_id)
    UNION ALL SELECT 'verification_forms', 'partner_id', partner_id
    FROM verification_forms ANTI JOIN partners USING (partner_id)
    UNION ALL SELECT 'monthly_traffic_reports', 'partner_id', partner_id
    FROM monthly_traffic_reports ANTI JOIN partners USING (partner_id)
    UNION ALL SELECT 'notifications', 'related_partner_id', related_partner_id
    FROM notifications ANTI JOIN partners ON partner_id = related_partner_id
    UNION ALL SELECT 'notifications', 'related_booking_id', related_booking_id
    FROM notifications ANTI JOIN bookings ON booking_id = related_booking_id
    UNION ALL SELECT 'notifications', 'related_invoice_id', related_invoice_id
    FROM notifications ANTI JOIN invoices ON invoice_id = related_invoice_id
    UNION ALL SELECT 'email_activity_log', 'partner_id', partner_id
    FROM email_activity_log ANTI JOIN partners USING (partner_id)
    UNION ALL SELECT 'email_activity_log', 'related_booking_id', related_booking_id
    FROM email_activity_log ANTI JOIN bookings ON booking_id = related_booking_id
    UNION ALL SELECT 'email_activity_log', 'related_invoice_id', related_invoice_id
    FROM email_activity_log ANTI JOIN invoices ON invoice_id = related_invoice_id
),
unlisted (table_name, column_name, content) AS (
    SELECT 'partners', 'commission_type', commission_type
    FROM partners WHERE commission_type NOT IN ('percentage', 'flat_rate')
    UNION ALL SELECT 'invoice_line_items', 'commission_type', commission_type
    FROM invoice_line_items WHERE commission_type NOT IN ('percentage', 'flat_rate')
    UNION ALL SELECT 'bookings', 'status', status
    FROM bookings WHERE status NOT IN ('scheduled', 'completed', 'canceled', 'rescheduled')
    UNION ALL SELECT 'invoices', 'status', status
    FROM invoices WHERE status NOT IN ('pending', 'sent', 'paid', 'failed')
    UNION ALL SELECT 'verification_forms', 'status', status
    FROM verification_forms WHERE status NOT IN ('sent', 'submitted', 'overdue')
    UNION ALL SELECT 'email_activity_log', 'status', status
    FROM email_activity_log WHERE status NOT IN ('sent', 'failed', 'bounced')
    UNION ALL SELECT 'notifications', 'notification_type', notification_type
    FROM notifications WHERE notification_type NOT IN
        ('verification_overdue', 'payment_overdue', 'new_booking', 'invoice_paid', 'system_alert')
)
SELECT table_name, column_name, 'reference' AS rule_name, id::VARCHAR AS bad_value, count(*) AS row_count
FROM dangling WHERE id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'allowed_values', content, count(*) FROM unlisted GROUP BY ALL
UNION ALL
SELECT 'invoices', 'billing_cycle', 'unique', partner_id || '/' || billing_cycle, count(*)
FROM invoices WHERE billing_cycle IS NOT NULL GROUP BY partner_id, billing_cycle HAVING count(*) > 1
