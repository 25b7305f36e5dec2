WITH p AS (
    SELECT partner_id FROM partners
    WHERE partner_id IN (SELECT partner_id FROM api_requests WHERE route = 'partner_delete')
),
b AS (
    SELECT booking_id FROM bookings
    WHERE partner_id IN (FROM p) OR booking_id IN (SELECT booking_id FROM api_requests WHERE route = 'booking_delete')
),
i AS (SELECT invoice_id FROM invoices WHERE partner_id IN (FROM p))
SELECT 'partners' AS table_name, partner_id::VARCHAR AS row_key, 'deleted' AS effect FROM p
UNION ALL SELECT 'bookings', booking_id::VARCHAR, 'deleted' FROM b
UNION ALL SELECT 'invoices', invoice_id::VARCHAR, 'deleted' FROM i
UNION ALL SELECT 'verification_forms', unique_token, 'deleted' FROM verification_forms WHERE partner_id IN (FROM p)
UNION ALL
SELECT 'monthly_traffic_reports', report_id::VARCHAR, 'deleted' FROM monthly_traffic_reports
WHERE partner_id IN (FROM p)
UNION ALL
SELECT 'invoice_line_items', line_item_id::VARCHAR, 'deleted' FROM invoice_line_items
WHERE booking_id IN (FROM b) OR invoice_id IN (FROM i)
UNION ALL
SELECT 'notifications', notification_id::VARCHAR, 'deleted' FROM notifications
WHERE related_partner_id IN (FROM p) OR related_booking_id IN (FROM b) OR related_invoice_id IN (FROM i)
UNION ALL
SELECT 'email_activity_log', email_id::VARCHAR, if(partner_id IN (FROM p), 'deleted', 'unlinked')
FROM email_activity_log
WHERE partner_id IN (FROM p) OR related_booking_id IN (FROM b) OR related_invoice_id IN (FROM i)
