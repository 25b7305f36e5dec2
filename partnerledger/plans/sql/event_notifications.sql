SELECT 'Invoice Created' AS title, invoice_id AS source_id, 'invoice_paid' AS notification_type,
       partner_id AS related_partner_id,
       'Consolidated invoice for ' || partner_name || ' created with '
           || (SELECT count(*) FROM invoice_line_items WHERE invoice_id = i.invoice_id)
           || ' line items ($' || amount || ')' AS message,
       i.created_at
FROM invoices i JOIN partners USING (partner_id) WHERE billing_cycle IS NOT NULL
UNION ALL
SELECT 'Invoice Paid', invoice_id, 'invoice_paid', partner_id,
       'Invoice #' || invoice_id || ' has been paid ($' || amount || ')', paid_date
FROM invoices SEMI JOIN partners USING (partner_id) WHERE status = 'paid'
UNION ALL
SELECT 'New Booking Reported', booking_id, 'new_booking', partner_id,
       guest_name || ' - ' || service_date || ' - $' || expected_net_revenue, created_at
FROM bookings SEMI JOIN partners USING (partner_id)
